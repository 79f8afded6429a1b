-- Every node with its out-degree and whether it has no out-links.
WITH f AS (
  SELECT regexp_extract_all(line, '\S+') AS f FROM peer_adjacency
), lines AS (
  SELECT f FROM f WHERE len(f) >= 1
), nodes AS (
  SELECT f[1] AS node_id FROM lines
  UNION
  SELECT unnest(f[2:]) FROM lines
), deg AS (
  SELECT f[1] AS node_id, sum(len(f) - 1) AS out_degree FROM lines GROUP BY 1
)
SELECT n.node_id, coalesce(d.out_degree, 0)::BIGINT AS out_degree, coalesce(d.out_degree, 0) = 0 AS dangling
FROM nodes n LEFT JOIN deg d USING (node_id)
