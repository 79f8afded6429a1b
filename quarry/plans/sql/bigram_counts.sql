-- Ordered adjacent token pairs within a line.
WITH toks AS (
  SELECT regexp_extract_all(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[a-z]+') AS t
  FROM corpus_lines
), positions AS (
  SELECT t, unnest(range(1, len(t))) AS i FROM toks WHERE len(t) >= 2
)
SELECT t[i] AS w1, t[i + 1] AS w2, count(*)::BIGINT AS count FROM positions GROUP BY 1, 2
