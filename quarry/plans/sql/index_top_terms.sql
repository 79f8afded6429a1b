-- The ten terms in the most ten-line documents.
WITH docs AS (
  SELECT ((row_number() OVER (ORDER BY file_name, line_no) - 1) // 10)::BIGINT AS doc_id, line
  FROM corpus_lines
), toks AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[a-z]+')) AS term
  FROM docs
), dfs AS (
  SELECT term, count(DISTINCT doc_id)::BIGINT AS df FROM toks GROUP BY term
)
SELECT (row_number() OVER (ORDER BY df DESC, term))::INTEGER AS rank, term, df
FROM dfs ORDER BY df DESC, term LIMIT 10
