-- Reference labels: 'spam' or '1' is positive.
WITH f AS (
  SELECT line_id, regexp_extract_all(line, '\S+') AS f FROM spam_qrels
)
SELECT line_id, f[1] AS doc_id, CASE WHEN f[2] IN ('spam', '1') THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM f WHERE len(f) >= 2
