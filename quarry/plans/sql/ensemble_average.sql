-- Mean score of the three stored models on each test instance.
WITH f AS (
  SELECT line_id, dataset, regexp_extract_all(line, '\S+') AS f FROM spam_instances
), inst AS (
  SELECT line_id, dataset, f[1] AS doc_id, list_transform(f[3:], lambda x: x::BIGINT) AS features FROM f WHERE len(f) >= 2
), mf AS (
  SELECT model, regexp_extract_all(line, '\S+') AS f FROM spam_models
), w AS (
  SELECT model, f[1]::BIGINT AS feature, f[2]::DOUBLE AS weight FROM mf WHERE len(f) >= 2
), names AS (
  SELECT DISTINCT model FROM w
), feats AS (
  SELECT line_id, unnest(features) AS feature FROM inst
), sums AS (
  SELECT feats.line_id, w.model, sum(w.weight) AS s FROM feats JOIN w USING (feature) GROUP BY 1, 2
), scores AS (
  SELECT i.line_id, n.model, i.dataset, i.doc_id, coalesce(s.s, 0.0) AS score
  FROM inst i CROSS JOIN names n LEFT JOIN sums s ON s.line_id = i.line_id AND s.model = n.model
), comb AS (
  SELECT line_id, doc_id, avg(score) AS score FROM scores
  WHERE dataset = 'test' AND model IN ('group_x', 'group_y', 'wide_crawl') GROUP BY 1, 2
)
SELECT line_id, doc_id, score, CASE WHEN score > 0 THEN 'spam' ELSE 'ham' END AS prediction FROM comb
