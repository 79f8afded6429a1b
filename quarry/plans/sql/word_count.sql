-- Occurrences of every token over all corpus lines.
WITH toks AS (
  SELECT unnest(regexp_extract_all(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[a-z]+')) AS token
  FROM corpus_lines
)
SELECT token, count(*)::BIGINT AS count FROM toks GROUP BY token
