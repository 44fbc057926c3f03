"""Reference implementations of the exact corpus queries, in DuckDB SQL over a view named ``documents``."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
WITH hashed AS (SELECT doc_id, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256 FROM documents)
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       text_sha256
FROM hashed
WINDOW same_text AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT serial, doc_id,
           concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM (SELECT serial, doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM worded)
    WINDOW text AS (PARTITION BY serial ORDER BY place)
    QUALIFY place <= greatest(size - 3, 1)
), sizes AS MATERIALIZED (
    SELECT serial, count(*) AS size FROM shingles GROUP BY serial
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.serial AS one, b.serial AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle)
          WHERE a.serial <> b.serial AND a.doc_id IS NOT NULL AND b.doc_id IS NOT NULL
          GROUP BY ALL)
    JOIN sizes a ON a.serial = one
    JOIN sizes b ON b.serial = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reached AS (
    SELECT serial, doc_id AS reached_id FROM worded
    UNION
    SELECT other, reached_id FROM reached JOIN links ON one = serial
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM worded
LEFT JOIN sizes USING (serial)
JOIN (SELECT serial, min(reached_id) AS component_id FROM reached GROUP BY serial) USING (serial)
"""

REPEATED_PASSAGES_SQL = r"""
WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT serial, place, word, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM (SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW ahead AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), covered AS (
    SELECT serial, place, word, bool_or(is_repeated) OVER (PARTITION BY serial ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM (SELECT *, passage IS NOT NULL AND count(*) OVER (PARTITION BY passage) > 1 AS is_repeated FROM windows)
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM worded LEFT JOIN covered USING (serial)
GROUP BY serial, doc_id
"""
