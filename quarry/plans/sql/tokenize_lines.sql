-- Lowercase a-z tokens of every corpus line. DuckDB lowercases the dotted
-- capital I to a plain i, so it is first spelled out as i plus a combining dot,
-- the full Unicode lowercase mapping.
SELECT line_id,
       regexp_extract_all(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[a-z]+') AS tokens
FROM corpus_lines
