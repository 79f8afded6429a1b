-- Occurrences of each term in each ten-line document.
WITH docs AS (
  SELECT ((row_number() OVER (ORDER BY file_name, line_no) - 1) // 10)::BIGINT AS doc_id, line
  FROM corpus_lines
), toks AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[a-z]+')) AS term
  FROM docs
)
SELECT term, doc_id, count(*)::BIGINT AS tf FROM toks GROUP BY term, doc_id
