"""DuckDB SQL reference queries that reproduce the results of the corpus jobs."""

import string

_LOWER_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array({_LOWER_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS piece_no, lang,
           regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM pieces
), placed AS (
    SELECT piece_no, lang, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), onwards AS (
    SELECT lang, list(word) OVER (
               PARTITION BY piece_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
           ) AS ahead
    FROM placed
), occurrences AS (
    SELECT lang, unnest([ahead[1 : size] FOR size IN range(1, len(ahead) + 1)]) AS words
    FROM onwards
), frequent AS (
    SELECT lang, words, count(*) AS a FROM occurrences GROUP BY ALL HAVING count(*) >= 30
), inner_parts AS (
    SELECT lang, a, len(words) AS size,
           unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS words
    FROM frequent
), cuts AS (
    SELECT lang, words, a, unnest(range(1, len(words))) AS k
    FROM frequent AS f
    WHERE NOT EXISTS (
        FROM inner_parts AS longer
        WHERE longer.lang = f.lang AND longer.words = f.words AND longer.size > len(f.words)
          AND 100 * longer.a >= 80 * f.a
    )
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.a, head.a AS l, rest.a AS r,
           (2000000 * c.a::HUGEINT // (head.a + rest.a))::BIGINT AS score
    FROM cuts AS c
    JOIN frequent AS head ON head.lang = c.lang AND head.words = c.words[1 : k]
    JOIN frequent AS rest ON rest.lang = c.lang AND rest.words = c.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM worded GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang)
QUALIFY rank <= 2000
"""

FIRST_COPIES = r"""
WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word,
           unnest(range(len(words))) AS place
    FROM worded
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
               PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
           ) AS passage
    FROM placed
), judged AS (
    SELECT row_no, word, place,
           place + 50 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_copy
    FROM windows
), uncovered AS (
    FROM judged
    QUALIFY bool_or(is_copy) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) IS NOT TRUE
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM uncovered GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (row_no)
"""

SOURCE_DIVERGENCE = rf"""
WITH texts AS (
    SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), vocabulary AS (
    SELECT lang, term FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM texts)
    GROUP BY ALL HAVING count(*) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, count(*) AS n
    FROM (SELECT lang, source, unnest(terms) AS term FROM texts) GROUP BY ALL
), filled AS (
    SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n
    FROM sources JOIN vocabulary USING (lang) LEFT JOIN counts USING (lang, source, term)
), shares AS (
    SELECT *, count(*) OVER own AS v,
           1 + 1000000000 * (n + 2) // (sum(n) OVER own + 2 * v) AS p,
           1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 2)
               // (sum(n) OVER (PARTITION BY lang) + 2 * v) AS q
    FROM filled
    WINDOW own AS (PARTITION BY lang, source)
), valued AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item,
           coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) AS value
    FROM sources AS one
    JOIN sources AS other ON one.lang = other.lang AND one.source <> other.source
    LEFT JOIN shares AS x ON x.lang = one.lang AND x.source = one.source
    LEFT JOIN shares AS y ON y.lang = one.lang AND y.source = other.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM valued
QUALIFY part = 'pair' OR rank <= 10
"""
