-- Per term: number of ten-line documents holding it and postings sorted by document.
WITH docs AS (
  SELECT ((row_number() OVER (ORDER BY file_name, line_no) - 1) // 10)::BIGINT AS doc_id, line
  FROM corpus_lines
), toks AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[a-z]+')) AS term
  FROM docs
), tf AS (
  SELECT term, doc_id, count(*)::BIGINT AS tf FROM toks GROUP BY term, doc_id
)
SELECT term, count(*)::BIGINT AS df, list(struct_pack(doc_id := doc_id, tf := tf) ORDER BY doc_id) AS postings
FROM tf GROUP BY term
