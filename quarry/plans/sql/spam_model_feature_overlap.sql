-- Features weighed by all three stored models, with each model's total weight side by side.
WITH f AS (
  SELECT model, regexp_extract_all(line, '\S+') AS f FROM spam_models
), w AS (
  SELECT model, f[1]::BIGINT AS feature, sum(f[2]::DOUBLE) AS weight FROM f WHERE len(f) >= 2 GROUP BY 1, 2
)
SELECT x.feature, x.weight AS weight_group_x, y.weight AS weight_group_y, c.weight AS weight_wide_crawl
FROM w x JOIN w y ON y.feature = x.feature AND y.model = 'group_y'
         JOIN w c ON c.feature = x.feature AND c.model = 'wide_crawl'
WHERE x.model = 'group_x'
