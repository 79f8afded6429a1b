-- Labelled sparse instances: doc id, 1.0 for 'spam', integer features in order.
WITH f AS (
  SELECT line_id, dataset, regexp_extract_all(line, '\S+') AS f FROM spam_instances
)
SELECT line_id, dataset, f[1] AS doc_id,
       CASE WHEN f[2] = 'spam' THEN 1.0 ELSE 0.0 END::DOUBLE AS label,
       list_transform(f[3:], lambda x: x::BIGINT) AS features
FROM f WHERE len(f) >= 2
