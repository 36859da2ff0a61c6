"""DuckDB reference queries, used by the tests to verify the Spark corpus jobs that can be fully expressed in SQL."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase


def _word_positions_sql(table: str, key: str, pattern: str) -> str:
    words_expr = f"regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{pattern}')"
    return f"""SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS length
               FROM (SELECT {key}, {words_expr} AS words FROM {table})"""


def _runs(words_sql: str, key: str, ngram_size: int) -> str:
    """Build SQL for the n-gram of up to ``ngram_size`` words starting at each position."""
    window_spec = f"PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING"
    return f"SELECT {key}, place, length, list(word) OVER ({window_spec}) AS run FROM ({words_sql})"


_TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x20\x09-\x0D]+"

BENCHMARK_CONTAMINATION = f"""
    WITH runs AS MATERIALIZED ({_runs(_word_positions_sql("documents", "doc_id", _TERM), "doc_id", 10)}),
    phrases AS MATERIALIZED (
        FROM ({_runs(_word_positions_sql("benchmark", "item_id", _TERM), "item_id", 10)})
        WHERE len(run) = least(length, 10)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(runs.place, runs.place + width)) AS place
        FROM runs CROSS JOIN (SELECT DISTINCT len(run) AS width FROM phrases)
        JOIN phrases ON phrases.run = runs.run[:width] AND len(phrases.run) = width)
    SELECT doc_id, coalesce(any_value(length), 0) AS n_words, count(DISTINCT place) AS n_hit,
        count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM documents LEFT JOIN (SELECT DISTINCT doc_id, length FROM runs) USING (doc_id) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id"""

NEAR_DUPLICATE_CLASSES = f"""
    WITH RECURSIVE sets AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
              FROM ({_runs(_word_positions_sql("documents", "doc_id", _WORD), "doc_id", 5)})
              WHERE len(run) = least(length, 5))),
    links AS MATERIALIZED (
        SELECT one.doc_id, other.doc_id AS neighbour FROM sets AS one JOIN sets AS other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION SELECT neighbour, origin FROM reached JOIN links USING (doc_id) WHERE neighbour > origin)
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(origin) AS component_id,
        doc_id = component_id AS kept
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id) GROUP BY doc_id"""

BEST_DOCUMENTS_PER_ITEM = f"""
    WITH postings AS MATERIALIZED (
        SELECT doc_id, word, length, count(*) AS tf
        FROM ({_word_positions_sql("documents", "doc_id", _TERM)}) GROUP BY ALL),
    corpus AS (SELECT count(DISTINCT doc_id) AS documents, sum(tf)::BIGINT AS total FROM postings),
    weights AS (
        SELECT word, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
        FROM postings, corpus GROUP BY word, documents),
    scores AS (
        SELECT item_id, doc_id,
            sum(weight * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * length * documents // total))))::BIGINT
                AS score
        FROM (SELECT item_id, word FROM ({_word_positions_sql("benchmark", "item_id", _TERM)}))
        JOIN postings USING (word) JOIN weights USING (word), corpus GROUP BY ALL)
    SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
        doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 10"""

_ASSIGNMENT_PATTERN = (
    """(?:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)"""
)
_LOWERCASE_TEXT = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
# Secret type -> (text expression, regex, capture group, minimum length of that group).
_SECRET_RULES = {
    "assign": (_LOWERCASE_TEXT, _ASSIGNMENT_PATTERN, 1, 8),
    "access": ("text", "AKIA[A-Z0-9]+", 0, 16),
    "hex": ("text", "[0-9a-f]+", 0, 32),
}
# A match's end offset is the cumulative length of all matches and gaps up to and including it.
_SECRET_SPANS = " UNION ALL ".join(
    f"""SELECT doc_id, '{secret_type}' AS kind, {rule_index} AS kind_order, length(found) AS size,
            sum(length(gap) + length(found)) OVER (PARTITION BY doc_id ORDER BY place) AS finish
        FROM (SELECT doc_id, unnest(matches) AS found, unnest(gaps) AS gap, generate_subscripts(gaps, 1) AS place
              FROM (SELECT doc_id, regexp_extract_all({text_expr}, '{pattern}') AS matches,
                        regexp_split_to_array({text_expr}, '{pattern}') AS gaps FROM documents))
        QUALIFY length(regexp_extract(found, '{pattern}', {group})) >= {min_length}"""
    for rule_index, (secret_type, (text_expr, pattern, group, min_length)) in enumerate(
        _SECRET_RULES.items()
    )
)

GENERIC_SECRETS = f"""
    SELECT doc_id, {", ".join(f"count(*) FILTER (kind = '{secret_type}') AS n_{secret_type}" for secret_type in _SECRET_RULES)},
        sha256(coalesce(
            string_agg(kind || ':' || (finish - size) || ':' || finish, ',' ORDER BY finish - size, kind_order), ''))
            AS base_sha256
    FROM documents LEFT JOIN ({_SECRET_SPANS}) USING (doc_id) GROUP BY doc_id"""
