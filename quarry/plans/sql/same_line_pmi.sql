-- Same-line PMI over the first 40 distinct tokens of each line, min count 5.
WITH toks AS (
  SELECT line_id,
         regexp_extract_all(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[a-z]+')[1:40] AS t
  FROM corpus_lines
), words AS (
  SELECT DISTINCT line_id, unnest(t) AS w FROM toks
), kept AS (
  SELECT line_id FROM words GROUP BY line_id HAVING count(*) >= 2
), kw AS (
  SELECT w.line_id, w.w FROM words w JOIN kept USING (line_id)
), n AS (
  SELECT count(*)::DOUBLE AS n FROM kept
), marg AS (
  SELECT w, count(*) AS c FROM kw GROUP BY w
), pairs AS (
  SELECT a.w AS x, b.w AS y, count(*)::BIGINT AS count
  FROM kw a JOIN kw b ON a.line_id = b.line_id AND a.w < b.w
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.x, p.y,
       log10(p.count::DOUBLE * n.n / (mx.c::DOUBLE * my.c::DOUBLE)) AS pmi,
       p.count
FROM pairs p, n, marg mx, marg my
WHERE mx.w = p.x AND my.w = p.y
