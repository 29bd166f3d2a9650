"""DuckDB reference queries that tests use to independently verify results expressible in SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_TERMS = r"regexp_extract_all(coalesce({}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_LOWER = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_HITS = f"""
WITH docs AS (SELECT doc_id, {_TERMS.format(_LOWER)} AS words FROM documents),
items AS (SELECT item_id, {_TERMS.format(_LOWER)} AS words FROM benchmark),
phrases AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width, words[i:i + 9] AS phrase
    FROM items, generate_series(1, greatest(len(words) - 9, 1)) AS starts(i)
    WHERE len(words) > 0),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs),
ahead AS (
    SELECT doc_id, i, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM tokens),
windows AS (
    SELECT doc_id, i, words[1:width] AS phrase FROM ahead, (SELECT DISTINCT width FROM phrases)),
covered AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + width)) AS place
    FROM windows JOIN phrases USING (phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

WORDS_WITHOUT_REPEATS = f"""
WITH docs AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs),
windows AS (
    SELECT doc_id, i, string_agg(word, ' ') OVER ahead AS phrase
    FROM tokens
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13),
repeats AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
covered AS (SELECT doc_id, unnest(range(i, i + 13)) AS i FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY i) AS text
    FROM tokens ANTI JOIN covered USING (doc_id, i) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""
