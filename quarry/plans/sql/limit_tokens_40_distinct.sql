-- First 40 tokens of each line, then first occurrences only, order kept.
WITH toks AS (
  SELECT line_id,
         regexp_extract_all(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[a-z]+')[1:40] AS t
  FROM corpus_lines
), numbered AS (
  SELECT line_id, t, unnest(range(1, len(t) + 1)) AS i FROM toks
), firsts AS (
  SELECT line_id, i, t[i] AS tok,
         min(i) OVER (PARTITION BY line_id, t[i]) AS first_i
  FROM numbered
)
SELECT c.line_id, coalesce(list(f.tok ORDER BY f.i) FILTER (WHERE f.i = f.first_i), []::VARCHAR[]) AS tokens
FROM corpus_lines c LEFT JOIN firsts f ON f.line_id = c.line_id
GROUP BY c.line_id
