"""Group spelling variants under their most frequent form.

A single edit affects only one half of a word, so words at edit distance 1 share either their first or their last half.
Words are therefore assigned to blocks (``cell``) keyed by length and prefix or suffix. Oversized blocks are split
recursively by halving the unconstrained middle of the word. Blocks are packed into tiles, and each tile is searched
with a bit-sliced position index. The cost scales with the vocabulary size rather than quadratically, even when many
words share a prefix.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.corpus import left_join_lookup, lower_ascii, texts
from loanloom.llm.position_index import PositionIndex
from loanloom.operators.frames import aggregate, union_all
from loanloom.operators.joins import lookup_join
from loanloom.workspace import checkpoint, releasing_checkpoints

LATIN_LETTERS = r"[A-Za-z\u00C0-\u00FF]+"

# A block compares words of length ``size`` with each other and with words of length ``size + 1``. Its words share a
# prefix of length ``head`` and a suffix of length ``tail``.
_WILDCARD_LENGTH_EXPR = "(size - head - tail)"
_SPLIT_BLOCK_EXPR = f"""inline(array(
    named_struct('head', head + int({_WILDCARD_LENGTH_EXPR} / 2), 'tail', tail),
    named_struct('head', head, 'tail', tail + int(({_WILDCARD_LENGTH_EXPR} + 1) / 2))))"""
_BLOCKING_KEY_EXPR = "xxhash64(size, head, tail, left(word, head), right(word, tail))"


def extract_words(docs: DataFrame, pattern: str = LATIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern`` in the full text, with ASCII letters lowercased.

    Null or empty text produces no rows. Each text is tokenised in a single task, using memory proportional to its
    length. Null and duplicate ids are handled as in ``deduplicate_documents``.
    """
    tokens = texts(docs).select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("run"),
    )
    return tokens.select("doc_id", lower_ascii(F.col("run")).alias("word"))


@releasing_checkpoints
def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    tile_words: int = 2048,
) -> DataFrame:
    """Map each ``word`` to its preferred spelling (``form``) and canonical spelling (``root``).

    The result also includes the word's count ``n``, its neighbour count ``n_near``, and the form's count ``form_n``.

    ``occurrences`` has one row per occurrence of a ``word``, so duplicate rows are counted. The vocabulary consists of
    words with at least ``min_length`` code points and ``min_count`` occurrences. Null and empty words are excluded, and
    empty input returns no rows. Words are neighbours if their Levenshtein distance in code points is exactly 1.

    A word's form is its most frequent neighbour, with ties broken by code-point order. It is null unless that neighbour
    is at least ``dominance`` times as frequent as the word. The root is found by following forms transitively. A very
    long word costs one step per character. ``tile_words`` controls the index size and does not affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            f"a form must be more frequent than its variants, got a dominance of {dominance}"
        )
    eligible_words = occurrences.select("word").filter(
        F.length("word") >= max(min_length, 1)
    )
    vocabulary = checkpoint(
        aggregate(eligible_words, ["word"], {"n": "count(*)"}).filter(
            F.col("n") >= min_count
        )
    )

    symmetric_pairs_expr = "inline(array(struct(one AS own, other AS near), struct(other AS own, one AS near)))"
    neighbours = aggregate(
        _find_neighbour_pairs(vocabulary, tile_words)
        .selectExpr(symmetric_pairs_expr)
        .select("own.word", "near"),
        ["word"],
        {"n_near": "count(*)", "best": "min_by(near, struct(-near.n, near.word))"},
    )
    form = F.when(F.col("best.n") >= dominance * F.col("n"), F.col("best"))
    with_forms = checkpoint(
        vocabulary.join(neighbours, "word", "left")
        .fillna(0, ["n_near"])
        .select(
            "word", "n", "n_near", form["word"].alias("form"), form["n"].alias("form_n")
        )
    )
    with_roots = with_forms.join(
        _resolve_roots(with_forms.filter("form IS NOT NULL")), "word", "left"
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _find_neighbour_pairs(vocabulary: DataFrame, tile_words: int) -> DataFrame:
    """Return the distinct pairs of words at edit distance 1, as ``one`` and ``other``.

    A word has at most about two neighbours per position and alphabet letter.
    """
    members = _assign_blocking_keys(vocabulary, tile_words)
    tile_id = F.pmod("cell", F.lit(max(math.ceil(members.count() / tile_words), 1)))
    entry_type = "struct<word: string, n: bigint>"
    tiles = members.select(tile_id.alias("tile"), "word", "n").groupBy("tile")
    return tiles.applyInArrow(
        lambda words: _find_pairs_in_tile(words),
        f"one {entry_type}, other {entry_type}",
    ).distinct()


def _assign_blocking_keys(vocabulary: DataFrame, max_block_size: int) -> DataFrame:
    """Assign each word several blocking keys (``cell``) so that any two neighbours share at least one.

    A block holds at most ``max_block_size`` words, unless only one wildcard position remains, in which case its size is
    bounded by the alphabet.
    """
    sizes_expr = "explode(array(length(word), length(word) - 1)) AS size"
    pending = vocabulary.selectExpr("word", "n", sizes_expr, "0 AS head", "0 AS tail")
    completed = []
    while True:
        members = pending.selectExpr("word", "n", "size", _SPLIT_BLOCK_EXPR).withColumn(
            "cell", F.expr(_BLOCKING_KEY_EXPR)
        )
        block_sizes = aggregate(
            members.filter(f"{_WILDCARD_LENGTH_EXPR} > 1"),
            ["cell"],
            {"load": "count(*)"},
        )
        oversized_blocks = checkpoint(
            block_sizes.filter(F.col("load") > max_block_size)
        )
        if oversized_blocks.isEmpty():
            return union_all([*completed, members]).select("cell", "word", "n")
        flagged = checkpoint(
            left_join_lookup(members, oversized_blocks, "cell", ["word"])
        )
        completed.append(flagged.filter("load IS NULL"))
        pending = flagged.filter("load IS NOT NULL")


def _find_pairs_in_tile(tile: pa.Table) -> pa.Table:
    entries = (
        tile.group_by(["word", "n"], use_threads=False).aggregate([]).sort_by("word")
    )
    words = entries["word"].to_pylist()
    left_idx, right_idx = PositionIndex(words).one_edit_from(words)
    structs = entries.to_struct_array()
    is_ordered = left_idx < right_idx
    return pa.table(
        {
            "one": structs.take(left_idx[is_ordered]),
            "other": structs.take(right_idx[is_ordered]),
        }
    )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a ``form``, using pointer jumping.

    Each iteration doubles the number of hops. Counts strictly increase along a chain, so there are no cycles.
    """
    roots = variants.selectExpr("word", "form AS root")
    while True:
        next_hops = roots.selectExpr("word AS root", "root AS further")
        joined = checkpoint(lookup_join(roots, next_hops, ["root"], ["word"]))
        roots = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return roots
