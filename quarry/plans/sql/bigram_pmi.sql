-- PMI of adjacent pairs within the first 40 tokens of each line, min count 10.
WITH toks AS (
  SELECT regexp_extract_all(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[a-z]+')[1:40] AS t
  FROM corpus_lines
), positions AS (
  SELECT t, unnest(range(1, len(t))) AS i FROM toks WHERE len(t) >= 2
), counts AS (
  SELECT t[i] AS w1, t[i + 1] AS w2, count(*)::BIGINT AS count FROM positions GROUP BY 1, 2
), total AS (
  SELECT sum(count)::DOUBLE AS n FROM counts
), left_m AS (
  SELECT w1, sum(count) AS c1 FROM counts GROUP BY w1
), right_m AS (
  SELECT w2, sum(count) AS c2 FROM counts GROUP BY w2
)
SELECT c.w1, c.w2, log10(c.count::DOUBLE * total.n / (l.c1::DOUBLE * r.c2::DOUBLE)) AS pmi, c.count
FROM counts c, total, left_m l, right_m r
WHERE c.count >= 10 AND l.w1 = c.w1 AND r.w2 = c.w2
