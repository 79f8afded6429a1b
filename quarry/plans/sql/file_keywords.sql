-- The ten words of each file with the highest count times log10(files / files with the word).
WITH toks AS (
  SELECT file_name, unnest(regexp_extract_all(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[a-z]+')) AS token
  FROM corpus_lines
), counts AS (
  SELECT file_name, token, count(*)::BIGINT AS count FROM toks GROUP BY ALL
), spread AS (
  SELECT token, count(*)::BIGINT AS files FROM counts GROUP BY token
), total AS (
  SELECT count(DISTINCT file_name) AS n FROM corpus_lines
), weighed AS (
  SELECT file_name, token, count, files, round(count * log10(n / files), 9) AS weight
  FROM counts JOIN spread USING (token), total
  WHERE files < n
), ranked AS (
  SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY weight DESC, token))::INTEGER AS rank,
         token, count, files, weight
  FROM weighed
)
SELECT * FROM ranked WHERE rank <= 10
