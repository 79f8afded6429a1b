-- Per query and mode: total hits and the ten best documents; no hits gives one null row.
WITH docs AS (
  SELECT ((row_number() OVER (ORDER BY file_name, line_no) - 1) // 10)::BIGINT AS doc_id, line
  FROM corpus_lines
), toks AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[a-z]+')) AS term
  FROM docs
), tf AS (
  SELECT term, doc_id, count(*)::BIGINT AS tf FROM toks GROUP BY term, doc_id
), qterms AS (
  SELECT query_id, unnest(regexp_extract_all(query, '\S+')) AS term FROM search_queries
), qmult AS (
  SELECT query_id, term, count(*) AS mult FROM qterms GROUP BY query_id, term
), needed AS (
  SELECT query_id, count(*) AS needed FROM qmult GROUP BY query_id
), scored AS (
  SELECT q.query_id, t.doc_id, sum(t.tf * q.mult)::BIGINT AS score, count(*) AS matched
  FROM qmult q JOIN tf t ON t.term = q.term GROUP BY q.query_id, t.doc_id
), hits AS (
  SELECT s.query_id, 'and' AS mode, s.doc_id, s.score FROM scored s JOIN needed n USING (query_id) WHERE s.matched = n.needed
  UNION ALL
  SELECT query_id, 'or' AS mode, doc_id, score FROM scored
), ranked AS (
  SELECT query_id, mode, doc_id, score,
         count(*) OVER (PARTITION BY query_id, mode) AS total_hits,
         row_number() OVER (PARTITION BY query_id, mode ORDER BY score DESC, doc_id) AS rank
  FROM hits
), modes AS (
  SELECT query_id, m.mode FROM search_queries, (VALUES ('and'), ('or')) AS m(mode)
)
SELECT m.query_id, m.mode, coalesce(r.total_hits, 0)::BIGINT AS total_hits, r.rank::INTEGER AS rank, r.doc_id, r.score
FROM modes m LEFT JOIN ranked r ON r.query_id = m.query_id AND r.mode = m.mode AND r.rank <= 10
