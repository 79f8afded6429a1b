-- The ten most frequent tokens, count descending then token.
WITH toks AS (
  SELECT unnest(regexp_extract_all(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[a-z]+')) AS token
  FROM corpus_lines
), counts AS (
  SELECT token, count(*)::BIGINT AS count FROM toks GROUP BY token
)
SELECT (row_number() OVER (ORDER BY count DESC, token))::INTEGER AS rank, token, count
FROM counts ORDER BY count DESC, token LIMIT 10
