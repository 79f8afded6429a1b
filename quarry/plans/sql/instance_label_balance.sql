-- Spam and ham instances per dataset.
WITH f AS (
  SELECT dataset, regexp_extract_all(line, '\S+') AS f FROM spam_instances
)
SELECT dataset, CASE WHEN f[2] = 'spam' THEN 1.0 ELSE 0.0 END::DOUBLE AS label, count(*)::BIGINT AS n
FROM f WHERE len(f) >= 2 GROUP BY 1, 2
