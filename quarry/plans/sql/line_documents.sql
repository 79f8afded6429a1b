-- Corpus order is file name then line number; ten consecutive lines per document.
SELECT line_id,
       (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS line_pos,
       ((row_number() OVER (ORDER BY file_name, line_no) - 1) // 10)::BIGINT AS doc_id
FROM corpus_lines
