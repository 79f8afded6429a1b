-- Occurrences of each query's words side by side within a line: places where the first word stands are compared in full.
WITH asked AS (
  SELECT query_id, regexp_extract_all(lower(replace(query, 'İ', 'i' || chr(775))), '[a-z]+') AS words
  FROM search_queries
), phrases AS (
  SELECT DISTINCT words, words[1] AS word FROM asked WHERE len(words) > 0
), toks AS (
  SELECT file_name, line_no, line_id,
         regexp_extract_all(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[a-z]+') AS t
  FROM corpus_lines
), places AS (
  SELECT *, unnest(t) AS word, generate_subscripts(t, 1) AS i FROM toks
), hits AS (
  SELECT words, file_name, line_no, line_id
  FROM places JOIN phrases USING (word)
  WHERE t[i:i + len(words) - 1] = words
), found AS (
  SELECT words, count(*)::BIGINT AS occurrences, count(DISTINCT line_id)::BIGINT AS lines,
         count(DISTINCT file_name)::BIGINT AS files,
         first(line_id ORDER BY file_name, line_no, line_id) AS first_line_id
  FROM hits GROUP BY words
)
SELECT query_id, array_to_string(words, ' ') AS phrase, coalesce(occurrences, 0) AS occurrences,
       coalesce(lines, 0) AS lines, coalesce(files, 0) AS files, first_line_id
FROM asked LEFT JOIN found USING (words)
