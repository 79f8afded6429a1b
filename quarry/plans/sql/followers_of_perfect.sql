-- Tokens right after 'perfect' on the same line, seen at least twice, ranked.
WITH toks AS (
  SELECT regexp_extract_all(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[a-z]+') AS t
  FROM corpus_lines
), positions AS (
  SELECT t, unnest(range(1, len(t))) AS i FROM toks WHERE len(t) >= 2
), found AS (
  SELECT t[i + 1] AS follower, count(*)::BIGINT AS count
  FROM positions WHERE t[i] = 'perfect' GROUP BY 1 HAVING count(*) >= 2
)
SELECT (row_number() OVER (ORDER BY count DESC, follower))::INTEGER AS rank, follower, count FROM found
