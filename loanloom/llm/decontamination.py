"""Find benchmark passages in training text with a positional inverted index.

Each input split becomes one index segment: postings of (term, document, position), sorted by term. Phrase search
intersects the posting lists of the phrase's two rarest terms at their expected distance. All phrases are matched
together within each document, so a posting is shuffled once regardless of how many phrases use its term. Only the few
remaining candidate starts are checked against the longer posting lists of the other terms. No step runs Python on the
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.corpus import (
    left_join_lookup,
    broadcast_if_small,
    is_broadcastable,
    lower_ascii,
    texts,
)
from loanloom.operators.frames import aggregate, with_columns
from loanloom.workspace import checkpoint, releasing_checkpoints

# A term is a run of ASCII letters, digits and non-ASCII characters.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel appended after each document's last term, so its position equals the document length.
_END_MARKER = ""
# Number of 64-bit words in the term-pair Bloom filter. Caps the broadcast row count regardless of benchmark size.
_FILTER_WORDS = 2**19
_OCCURRENCE_KEYS = ["doc_id", "phrase_id", "start", "length"]
# Greedily assign each term the first unused position within the drift. All ranges have the same length, so if the
# greedy assignment fails, no valid assignment exists.
_ASSIGN_POSITIONS_EXPR = """named_struct(
    'positions', aggregate(sequence(0, length - 1), CAST(array() AS array<int>), (taken, slot) -> array_append(taken,
        array_min(filter(hits, hit -> hit.offset = slot AND hit.drift <= drift
                                      AND NOT array_contains(taken, hit.position)).position))),
    'drift', drift)"""
_ALL_TERMS_MATCHED_EXPR = "forall(tried.positions, place -> place IS NOT NULL)"


def _extract_words(text_col: str) -> Column:
    return F.regexp_extract_all(text_col, F.lit(_TERM_PATTERN), 0)


def _hash_term(word: Column) -> Column:
    return F.xxhash64(lower_ascii(word))


def build_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Build postings (``term``, ``doc_id``, ``position``) from full texts, sorted for storage as Parquet.

    Terms are 64-bit hashes of ASCII-lowercased words. A full index can be reused for any benchmark. An index
    restricted to the ``term`` column of ``terms`` is smaller, but only supports phrases made of those terms. If
    ``terms`` is too large to broadcast, the filter is skipped to avoid a shuffle.
    """
    words = texts(docs).select(
        "doc_id",
        F.posexplode(F.array_append(_extract_words("text"), _END_MARKER)).alias(
            "position", "word"
        ),
    )
    postings = words.select(
        _hash_term(F.col("word")).alias("term"), "doc_id", "position"
    )
    if terms is not None:
        end_marker = docs.sparkSession.range(1).select(
            _hash_term(F.lit(_END_MARKER)).alias("term")
        )
        postings = _prefilter_postings(postings, terms.select("term").union(end_marker))
    return postings.sortWithinPartitions("term")


def _prefilter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Filter postings to ``terms``, or return them unfiltered if ``terms`` is too large to broadcast."""
    distinct_terms = checkpoint(terms.distinct())
    return (
        postings.join(F.broadcast(distinct_terms), "term", "left_semi")
        if is_broadcastable(distinct_terms)
        else postings
    )


def extract_benchmark_phrases(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Return each item's n-grams of ``window`` words as ``item_id``, ``phrase_id`` and ``terms``.

    An item shorter than ``window`` yields one phrase, and an item without words yields none.
    """
    items = benchmark.select(
        "item_id", F.transform(_extract_words("text"), _hash_term).alias("terms")
    ).filter("size(terms) > 0")
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1)))
    )
    ngrams = items.select("*", starts.alias("start")).select(
        "item_id", F.slice("terms", "start", window).alias("terms")
    )
    return ngrams.select(
        "item_id", F.xxhash64("terms").alias("phrase_id"), "terms"
    ).distinct()


@releasing_checkpoints
def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return every phrase occurrence in a stored index as ``doc_id``, ``phrase_id``, ``positions`` and ``drift``.

    A positive ``slop`` enables proximity search: each term may be up to ``slop`` positions from its expected position
    relative to the phrase's rarest term, and no word is matched twice. ``drift`` is the minimum slop needed for the
    match, and is 0 for an exact match.
    """
    phrases = checkpoint(phrases.select("phrase_id", "terms").distinct())
    candidate_starts = checkpoint(_starts(index, phrases, slop))

    candidate_docs = broadcast_if_small(
        checkpoint(candidate_starts.select("doc_id").distinct())
    )
    probes = (
        left_join_lookup(candidate_starts, phrases, "phrase_id", ["doc_id"])
        .selectExpr(*_OCCURRENCE_KEYS, "anchor", "posexplode(terms) AS (offset, term)")
        .selectExpr(
            "*",
            f"explode(IF(offset = anchor, array(0), sequence(-{slop}, {slop}))) AS shift",
        )
        .selectExpr("*", "start + offset + shift AS position")
    )
    matched_terms = probes.join(
        index.join(candidate_docs, "doc_id", "left_semi"),
        ["doc_id", "position", "term"],
    )
    hits = aggregate(
        matched_terms,
        _OCCURRENCE_KEYS,
        {"hits": "collect_list(struct(offset, position, abs(shift) AS drift))"},
    )
    best_match_expr = f"get(filter(transform(sequence(0, {slop}), drift -> {_ASSIGN_POSITIONS_EXPR}), tried -> {_ALL_TERMS_MATCHED_EXPR}), 0)"
    matches = hits.filter("size(hits) >= length").selectExpr(
        "doc_id", "phrase_id", f"inline(array({best_match_expr}))"
    )
    return matches.filter("drift IS NOT NULL")


def _starts(index: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    """Find candidate starts by matching each phrase's two rarest terms. ``anchor`` is the rarest term's offset."""
    term_pairs = checkpoint(_find_rarest_term_pairs(index, phrases, slop))
    postings = _prefilter_postings(
        index, term_pairs.selectExpr("explode(array(earlier, later)) AS term")
    )
    max_distance = term_pairs.agg(F.max("distance")).first()[0] or 0
    hashed_pairs = with_columns(
        term_pairs, {"pair": "xxhash64(earlier, later, distance)"}
    )
    phrases_by_pair = checkpoint(
        aggregate(
            hashed_pairs,
            ["pair"],
            {"uses": "collect_list(struct(phrase_id, length, anchor, lag))"},
        )
    )
    candidate_pairs = checkpoint(
        _apply_bloom_filter(
            _build_proximity_pairs(postings, max_distance), phrases_by_pair
        )
    )
    matches = left_join_lookup(
        candidate_pairs, phrases_by_pair, "pair", ["doc_id", "position"]
    ).selectExpr("doc_id", "position", "inline(uses)")
    return (
        with_columns(matches, {"start": "position - lag"})
        .select(*_OCCURRENCE_KEYS, "anchor")
        .distinct()
    )


def _find_rarest_term_pairs(
    index: DataFrame, phrases: DataFrame, slop: int
) -> DataFrame:
    """Return one row per allowed ``distance`` between each phrase's two rarest terms, ``earlier`` and ``later``.

    ``lag`` is the earlier term's offset from the phrase start. A single-term phrase pairs its term with itself.
    """
    rarest_terms = aggregate(
        _rank_terms_by_rarity(index, phrases).filter("rarity <= 2"),
        ["phrase_id", "length"],
        {
            "rarest": "min_by(struct(offset, term), rarity)",
            "second": "max_by(struct(offset, term), rarity)",
        },
    )
    shifted = rarest_terms.selectExpr(
        "*", f"explode(sequence(-{slop}, {slop})) AS shift"
    )
    gaps = with_columns(
        shifted, {"gap": "second.offset - rarest.offset + shift"}
    ).filter("(gap = 0) = (length = 1)")
    return gaps.selectExpr(
        "phrase_id",
        "length",
        "rarest.offset AS anchor",
        "IF(gap < 0, second.term, rarest.term) AS earlier",
        "IF(gap < 0, rarest.term, second.term) AS later",
        "abs(gap) AS distance",
        "rarest.offset + least(gap, 0) AS lag",
    )


def _build_proximity_pairs(postings: DataFrame, max_distance: int) -> DataFrame:
    """Build a ``pair`` hash of each posting with itself and each later posting within ``max_distance`` positions."""
    over_clause = "OVER (PARTITION BY doc_id ORDER BY position)"
    lead_exprs = [
        f"lead(posting, {offset}) {over_clause}"
        for offset in range(1, max_distance + 1)
    ]
    with_lookahead = with_columns(
        with_columns(postings, {"posting": "struct(position, term)"}),
        {"ahead": f"array({', '.join(['posting', *lead_exprs])})"},
    )
    pairs = with_lookahead.selectExpr(
        "doc_id", "position", "term", "explode(ahead) AS later"
    )
    return pairs.filter(f"later.position - position <= {max_distance}").selectExpr(
        "doc_id",
        "position",
        "xxhash64(term, later.term, later.position - position) AS pair",
    )


def _apply_bloom_filter(candidates: DataFrame, target_pairs: DataFrame) -> DataFrame:
    """Keep ``candidates`` whose ``pair`` is in ``target_pairs``, plus a few false positives, without shuffling them."""
    word = {"word": f"pmod(shiftright(pair, 12), {_FILTER_WORDS})"}
    mask_expr = (
        "(shiftleft(1L, int(pair & 63)) | shiftleft(1L, int(shiftright(pair, 6) & 63)))"
    )
    bloom_filter = aggregate(
        with_columns(target_pairs.select("pair"), word),
        ["word"],
        {"bits": f"bit_or({mask_expr})"},
    )
    probed = with_columns(candidates, word).join(F.broadcast(bloom_filter), "word")
    return probed.filter(f"(bits & {mask_expr}) = {mask_expr}").select(
        candidates.columns
    )


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per phrase and offset, with ``rarity`` 1 for the term with the lowest corpus frequency."""
    phrase_terms = phrases.select(
        "phrase_id",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    frequencies = checkpoint(index.groupBy("term").agg(F.count("*").alias("frequency")))
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    with_frequency = left_join_lookup(phrase_terms, frequencies, "term", ["phrase_id"])
    return with_frequency.withColumn("rarity", F.row_number().over(rarity_window)).drop(
        "frequency"
    )


@releasing_checkpoints
def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure benchmark contamination per document: ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    ``n_hit`` is the number of words covered by a benchmark phrase. It, ``item_ids`` and ``contaminated`` use exact
    matches only. ``n_near_hit`` and ``near_item_ids`` also include proximity matches within ``slop``.

    Empty input returns no rows. A long text is tokenised in one task, using memory proportional to its length.
    ``benchmark`` has ``item_id`` and ``text``. Null or empty text in either input has no words, and an empty benchmark
    matches nothing. Duplicate items count once; an item with a null id contributes hits but is not listed. Null and
    duplicate document ids are handled as in ``deduplicate_documents``.
    """
    phrases = checkpoint(extract_benchmark_phrases(benchmark, window))
    terms = phrases.select(F.explode("terms").alias("term"))
    index = checkpoint(build_index(docs, terms))
    matches = find_phrases(index, phrases, slop)

    items_by_phrase = checkpoint(
        aggregate(phrases, ["phrase_id"], {"owners": "collect_set(item_id)"})
    )
    matched_words = matches.selectExpr(
        "doc_id", "drift", "explode(positions) AS position"
    )
    matched_items = left_join_lookup(
        matches, items_by_phrase, "phrase_id", ["doc_id"]
    ).selectExpr("doc_id", "drift", "explode(owners) AS item_id")
    hit_counts = aggregate(
        aggregate(matched_words, ["doc_id", "position"], {"drift": "min(drift)"}),
        ["doc_id"],
        {"n_hit": "count_if(drift = 0)", "n_near_hit": "count(*)"},
    )
    exact_item_expr = "IF(drift = 0, item_id, NULL)"
    item_aggs = {
        "item_ids": f"collect_set({exact_item_expr})",
        "near_item_ids": "collect_set(item_id)",
    }
    items_by_doc = aggregate(matched_items, ["doc_id"], item_aggs)
    doc_lengths = index.filter(F.col("term") == _hash_term(F.lit(_END_MARKER)))
    return (
        doc_lengths.join(hit_counts, "doc_id", "left")
        .join(items_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "bigint(position) AS n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(sort_array(item_ids), array()) AS item_ids",
            "(n_hit > 0) IS TRUE AS contaminated",
            "coalesce(n_near_hit, 0) AS n_near_hit",
            "coalesce(sort_array(near_item_ids), array()) AS near_item_ids",
        )
    )
