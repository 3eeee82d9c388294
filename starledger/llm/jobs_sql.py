"""Reference DuckDB SQL for the exact text jobs, without prefiltering or hash-based matching."""


def _words_sql(table: str, key: str, text_expr: str) -> str:
    pattern = r"[^\x20\x09-\x0D]+"
    return f"SELECT {key}, regexp_extract_all(coalesce({text_expr}, ''), '{pattern}') words FROM {table}"


def _shingles_sql(table: str, key: str, text_expr: str) -> str:
    return f"""
        SELECT DISTINCT {key}, unnest([
            array_to_string(words[place:place + 4], ' ')
            FOR place IN range(1, greatest(len(words) - 3, 2))
        ]) AS shingle
        FROM ({_words_sql(table, key, text_expr)}) WHERE len(words) > 0"""


_TERMS = "regexp_replace(lower(text), '[[:punct:]]', ' ', 'g')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size
    FROM ({_shingles_sql("benchmark", "item_id", _TERMS)})
), matches AS (
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM ({_shingles_sql("documents", "doc_id", _TERMS)}) JOIN items USING (shingle)
    GROUP BY doc_id, item_id, size HAVING containment >= 0.75
)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id)::int AS n_items,
    coalesce(max(containment), 0) AS containment,
    coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids
FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH split AS ({_words_sql("documents", "doc_id", "text")}), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM placed QUALIFY place + 49 <= size
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 50)) AS place FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

_LINKS = f"""sets AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM ({_shingles_sql("documents", "doc_id", _ASCII_LOWER)})
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner, 2 * count(*) = one.size + other.size AS is_equal
    FROM sets one JOIN sets other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_LINKS}, reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_LINKS = f"""
WITH {_LINKS}
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles,
    coalesce(min(partner) FILTER (is_equal), doc_id) AS class_id,
    count(*) FILTER (partner <> doc_id) AS n_links
FROM documents LEFT JOIN links USING (doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id) GROUP BY doc_id
"""
