-- PageRank, damping 0.85, ten rounds unrolled; dangling rank is spread over all nodes.
WITH f AS (
  SELECT regexp_extract_all(line, '\S+') AS f FROM peer_adjacency
), lines AS (
  SELECT f FROM f WHERE len(f) >= 1
), edges AS (
  SELECT f[1] AS src, unnest(f[2:]) AS dst FROM lines WHERE len(f) >= 2
), nodes AS (
  SELECT node_id FROM (SELECT f[1] AS node_id FROM lines UNION SELECT dst FROM edges)
), deg AS MATERIALIZED (
  SELECT n.node_id, coalesce(d.out_degree, 0) AS out_degree
  FROM nodes n LEFT JOIN (SELECT src, count(*) AS out_degree FROM edges GROUP BY src) d ON d.src = n.node_id
), ew AS MATERIALIZED (
  SELECT e.src, e.dst, count(*)::DOUBLE / d.out_degree::DOUBLE AS w
  FROM edges e JOIN deg d ON d.node_id = e.src GROUP BY e.src, e.dst, d.out_degree
), n AS (
  SELECT count(*)::DOUBLE AS n FROM nodes
),
r0 AS MATERIALIZED (
  SELECT d.node_id, d.out_degree, 1.0 / n.n AS rank FROM deg d, n
),
r1 AS MATERIALIZED (
  SELECT p.node_id, p.out_degree,
         0.85 * coalesce(c.inflow, 0.0) + (0.15 + 0.85 * (SELECT coalesce(sum(rank), 0.0) FROM r0 WHERE out_degree = 0)) / (SELECT n FROM n) AS rank
  FROM r0 p
  LEFT JOIN (SELECT e.dst, sum(q.rank * e.w) AS inflow FROM ew e JOIN r0 q ON q.node_id = e.src GROUP BY e.dst) c
    ON c.dst = p.node_id
),
r2 AS MATERIALIZED (
  SELECT p.node_id, p.out_degree,
         0.85 * coalesce(c.inflow, 0.0) + (0.15 + 0.85 * (SELECT coalesce(sum(rank), 0.0) FROM r1 WHERE out_degree = 0)) / (SELECT n FROM n) AS rank
  FROM r1 p
  LEFT JOIN (SELECT e.dst, sum(q.rank * e.w) AS inflow FROM ew e JOIN r1 q ON q.node_id = e.src GROUP BY e.dst) c
    ON c.dst = p.node_id
),
r3 AS MATERIALIZED (
  SELECT p.node_id, p.out_degree,
         0.85 * coalesce(c.inflow, 0.0) + (0.15 + 0.85 * (SELECT coalesce(sum(rank), 0.0) FROM r2 WHERE out_degree = 0)) / (SELECT n FROM n) AS rank
  FROM r2 p
  LEFT JOIN (SELECT e.dst, sum(q.rank * e.w) AS inflow FROM ew e JOIN r2 q ON q.node_id = e.src GROUP BY e.dst) c
    ON c.dst = p.node_id
),
r4 AS MATERIALIZED (
  SELECT p.node_id, p.out_degree,
         0.85 * coalesce(c.inflow, 0.0) + (0.15 + 0.85 * (SELECT coalesce(sum(rank), 0.0) FROM r3 WHERE out_degree = 0)) / (SELECT n FROM n) AS rank
  FROM r3 p
  LEFT JOIN (SELECT e.dst, sum(q.rank * e.w) AS inflow FROM ew e JOIN r3 q ON q.node_id = e.src GROUP BY e.dst) c
    ON c.dst = p.node_id
),
r5 AS MATERIALIZED (
  SELECT p.node_id, p.out_degree,
         0.85 * coalesce(c.inflow, 0.0) + (0.15 + 0.85 * (SELECT coalesce(sum(rank), 0.0) FROM r4 WHERE out_degree = 0)) / (SELECT n FROM n) AS rank
  FROM r4 p
  LEFT JOIN (SELECT e.dst, sum(q.rank * e.w) AS inflow FROM ew e JOIN r4 q ON q.node_id = e.src GROUP BY e.dst) c
    ON c.dst = p.node_id
),
r6 AS MATERIALIZED (
  SELECT p.node_id, p.out_degree,
         0.85 * coalesce(c.inflow, 0.0) + (0.15 + 0.85 * (SELECT coalesce(sum(rank), 0.0) FROM r5 WHERE out_degree = 0)) / (SELECT n FROM n) AS rank
  FROM r5 p
  LEFT JOIN (SELECT e.dst, sum(q.rank * e.w) AS inflow FROM ew e JOIN r5 q ON q.node_id = e.src GROUP BY e.dst) c
    ON c.dst = p.node_id
),
r7 AS MATERIALIZED (
  SELECT p.node_id, p.out_degree,
         0.85 * coalesce(c.inflow, 0.0) + (0.15 + 0.85 * (SELECT coalesce(sum(rank), 0.0) FROM r6 WHERE out_degree = 0)) / (SELECT n FROM n) AS rank
  FROM r6 p
  LEFT JOIN (SELECT e.dst, sum(q.rank * e.w) AS inflow FROM ew e JOIN r6 q ON q.node_id = e.src GROUP BY e.dst) c
    ON c.dst = p.node_id
),
r8 AS MATERIALIZED (
  SELECT p.node_id, p.out_degree,
         0.85 * coalesce(c.inflow, 0.0) + (0.15 + 0.85 * (SELECT coalesce(sum(rank), 0.0) FROM r7 WHERE out_degree = 0)) / (SELECT n FROM n) AS rank
  FROM r7 p
  LEFT JOIN (SELECT e.dst, sum(q.rank * e.w) AS inflow FROM ew e JOIN r7 q ON q.node_id = e.src GROUP BY e.dst) c
    ON c.dst = p.node_id
),
r9 AS MATERIALIZED (
  SELECT p.node_id, p.out_degree,
         0.85 * coalesce(c.inflow, 0.0) + (0.15 + 0.85 * (SELECT coalesce(sum(rank), 0.0) FROM r8 WHERE out_degree = 0)) / (SELECT n FROM n) AS rank
  FROM r8 p
  LEFT JOIN (SELECT e.dst, sum(q.rank * e.w) AS inflow FROM ew e JOIN r8 q ON q.node_id = e.src GROUP BY e.dst) c
    ON c.dst = p.node_id
),
r10 AS MATERIALIZED (
  SELECT p.node_id, p.out_degree,
         0.85 * coalesce(c.inflow, 0.0) + (0.15 + 0.85 * (SELECT coalesce(sum(rank), 0.0) FROM r9 WHERE out_degree = 0)) / (SELECT n FROM n) AS rank
  FROM r9 p
  LEFT JOIN (SELECT e.dst, sum(q.rank * e.w) AS inflow FROM ew e JOIN r9 q ON q.node_id = e.src GROUP BY e.dst) c
    ON c.dst = p.node_id
)
SELECT node_id, rank FROM r10
