-- One row per target occurrence of each adjacency line.
WITH f AS (
  SELECT line_id, regexp_extract_all(line, '\S+') AS f FROM peer_adjacency
)
SELECT line_id, unnest(range(1, len(f)))::INTEGER AS pos, f[1] AS src, unnest(f[2:]) AS dst
FROM f WHERE len(f) >= 2
