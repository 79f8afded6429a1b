-- The fifty bigrams with the highest relative frequency, ties fully broken.
WITH toks AS (
  SELECT regexp_extract_all(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[a-z]+') AS t
  FROM corpus_lines
), positions AS (
  SELECT t, unnest(range(1, len(t))) AS i FROM toks WHERE len(t) >= 2
), counts AS (
  SELECT t[i] AS w1, t[i + 1] AS w2, count(*)::BIGINT AS count FROM positions GROUP BY 1, 2
), freq AS (
  SELECT w1, w2, count::DOUBLE / (sum(count) OVER (PARTITION BY w1))::DOUBLE AS rel_freq, count FROM counts
)
SELECT (row_number() OVER (ORDER BY rel_freq DESC, count DESC, w1, w2))::INTEGER AS rank, w1, w2, rel_freq, count
FROM freq ORDER BY rel_freq DESC, count DESC, w1, w2 LIMIT 50
