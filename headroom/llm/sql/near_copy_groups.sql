WITH RECURSIVE texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), placed AS (
  SELECT row_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
  FROM texts
), shingles AS MATERIALIZED (
  SELECT DISTINCT row_id, string_agg(word, ' ')
    OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM placed
  QUALIFY place = 0 OR place + 5 <= n_words
), sized AS MATERIALIZED (
  SELECT row_id, doc_id, count(shingle) AS n_shingles
  FROM texts LEFT JOIN shingles USING (row_id) GROUP BY ALL
), sharing AS (
  SELECT a.row_id AS one, b.row_id AS other, count(*) AS shared
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
  SELECT one, other FROM sharing JOIN sized a ON a.row_id = one JOIN sized b ON b.row_id = other
  WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
    AND a.doc_id IS NOT NULL AND b.doc_id IS NOT NULL
), reached AS (
  SELECT row_id, doc_id AS origin FROM sized
  UNION
  SELECT other, origin FROM reached JOIN links ON one = row_id
)
SELECT doc_id, n_shingles, min(origin) AS component_id,
  doc_id IS NOT DISTINCT FROM min(origin) AS kept
FROM sized JOIN reached USING (row_id)
GROUP BY row_id, doc_id, n_shingles
