-- One follower map per first word, with the map's total.
WITH toks AS (
  SELECT regexp_extract_all(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[a-z]+') AS t
  FROM corpus_lines
), positions AS (
  SELECT t, unnest(range(1, len(t))) AS i FROM toks WHERE len(t) >= 2
), counts AS (
  SELECT t[i] AS w1, t[i + 1] AS w2, count(*)::BIGINT AS count FROM positions GROUP BY 1, 2
)
SELECT w1, map_from_entries(list(struct_pack(k := w2, v := count) ORDER BY w2)) AS followers, sum(count)::BIGINT AS total
FROM counts GROUP BY w1
