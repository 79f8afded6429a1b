-- AUC of stored (five-decimal) predictions: group_x, wide_crawl and the group_x/group_y vote.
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
), qf AS (
  SELECT regexp_extract_all(line, '\S+') AS f FROM spam_qrels
), labels AS (
  SELECT f[1] AS doc_id, CASE WHEN f[2] IN ('spam', '1') THEN 1.0 ELSE 0.0 END AS label FROM qf WHERE len(f) >= 2
), stored AS (
  SELECT 'group_x' AS evaluation, doc_id, format('{:.5f}', score)::DOUBLE AS score FROM scores
  WHERE dataset = 'test' AND model = 'group_x'
  UNION ALL
  SELECT 'wide_crawl', doc_id, format('{:.5f}', score)::DOUBLE FROM scores
  WHERE dataset = 'test' AND model = 'wide_crawl'
  UNION ALL
  SELECT 'vote_group_x_group_y', doc_id, format('{:.5f}', sum(CASE WHEN score > 0 THEN 1.0 ELSE -1.0 END))::DOUBLE
  FROM scores WHERE dataset = 'test' AND model IN ('group_x', 'group_y') GROUP BY line_id, doc_id
), ex AS (
  SELECT s.evaluation, s.score, l.label FROM stored s JOIN labels l USING (doc_id)
), cnt AS (
  SELECT evaluation, count(*) AS examples,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS p, sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS n
  FROM ex GROUP BY evaluation
), pairs AS (
  SELECT a.evaluation, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS area
  FROM ex a JOIN ex b ON a.evaluation = b.evaluation AND a.label = 1 AND b.label = 0 GROUP BY a.evaluation
), evals AS (
  SELECT * FROM (VALUES ('group_x'), ('wide_crawl'), ('vote_group_x_group_y')) AS v(evaluation)
)
SELECT e.evaluation,
       CASE WHEN coalesce(c.p, 0) > 0 AND coalesce(c.n, 0) > 0 THEN coalesce(pr.area, 0.0) / (c.p::DOUBLE * c.n::DOUBLE) END AS auc,
       coalesce(c.examples, 0)::BIGINT AS examples
FROM evals e LEFT JOIN cnt c USING (evaluation) LEFT JOIN pairs pr USING (evaluation)
