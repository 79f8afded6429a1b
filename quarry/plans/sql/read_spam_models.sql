-- Model weights from feature<TAB>weight lines.
WITH f AS (
  SELECT model, regexp_extract_all(line, '\S+') AS f FROM spam_models
)
SELECT model, f[1]::BIGINT AS feature, f[2]::DOUBLE AS weight FROM f WHERE len(f) >= 2
