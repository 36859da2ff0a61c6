"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from loanloom.llm import near_duplicates as tiling
from loanloom.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from loanloom.llm.overlap_bounds import partner_limits
from loanloom.llm.queries import near_duplicates
from loanloom.llm.shingles import compute_shingle_sets, compute_minhash_signatures
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    lower_ascii,
    generate_text,
    split_words,
)


def shingles_of(text):
    words = split_words(lower_ascii(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_near_duplicates(texts):
    shingle_sets, labels = {n: shingles_of(text) for n, text in texts.items()}, {
        n: n for n in texts
    }
    for left, right in combinations(texts, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {n: low if label == high else label for n, label in labels.items()}
    return {n: (n, len(shingle_sets[n]), labels[n], labels[n] == n) for n in texts}


def test_matches_reference_on_edge_case_corpus(spark, odd_corpus_dir, odd_texts):
    assert collect_by_doc_id(
        near_duplicates(spark, odd_corpus_dir)
    ) == reference_near_duplicates(odd_texts)


@pytest.mark.parametrize("block_places", [256, 6])
def test_clusters_chains_and_near_misses_match_reference_across_block_sizes(
    spark, block_places
):
    rng = random.Random(17)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(120)]
        + chain
        + [base] * 40
    )
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(5, 40))}" for _ in range(50)
    ] + ["a b", "A  b", "a b c", "b a"]
    # Sharing 30 of 40 shingles is exactly at the Jaccard threshold; 29 is just below it.
    words = [f"w{n}" for n in range(44)]
    texts += [" ".join(words), " ".join(words[:34]), " ".join(words[11:])]
    rng.shuffle(texts)
    actual = collect_by_doc_id(
        near_duplicate_classes(
            documents(spark, texts).repartition(4), block_places=block_places
        )
    )
    assert actual == reference_near_duplicates(dict(enumerate(texts)))


def test_tile_of_near_duplicates_returns_spanning_tree_instead_of_all_pairs():
    rng = random.Random(18)
    base = generate_text(rng, 300)
    texts = pa.array([apply_random_edits(rng, base, 1) for _ in range(200)])
    signatures = compute_minhash_signatures(*compute_shingle_sets(texts, 5), 64)
    tile = pa.table(
        {
            "component": range(200),
            "block": [0] * 200,
            "text": texts,
            "tokens": list(map(sorted, signatures.tolist())),
        }
    )
    assert (
        len(
            SimilarityConfig().link_tile(
                tile.append_column("doc_id", tile["component"])
            )
        )
        == 199
    )


def test_minhash_collisions_follow_binomial_distribution_and_meet_threshold():
    pairs = [
        [f"p{pair}w{n}" for n in range(length)]
        for pair in range(2000)
        for length in (44, 34)
    ]
    signatures = compute_minhash_signatures(
        *compute_shingle_sets(pa.array(map(" ".join, pairs)), 5), 64
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert (collisions.mean(), collisions.var()) == pytest.approx((48, 12), rel=0.1)
    assert collisions.min() >= SimilarityConfig().min_collisions == 30


def generate_templated_texts(rng, template, suffix_lengths):
    return [f"{template} {generate_text(rng, length)}" for length in suffix_lengths]


def test_templated_pages_avoid_all_pairs_block_comparison(spark, monkeypatch):
    rng = random.Random(19)
    pages = generate_templated_texts(rng, generate_text(rng, 104), [28] * 120)
    # Two near-duplicate clusters, each with a similarity of 0.63 to all other pages.
    texts = (
        pages
        + generate_templated_texts(rng, pages[0], [1] * 3)
        + generate_templated_texts(rng, pages[1], [1] * 3)
    )
    remaining_tiles = tiling._remaining_tiles
    tile_row_counts = []

    def remaining_tiles_spy(*args, **kwargs):
        tiles = remaining_tiles(*args, **kwargs)
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(tiling, "_remaining_tiles", remaining_tiles_spy)
    assert collect_by_doc_id(
        near_duplicate_classes(documents(spark, texts), block_places=6)
    ) == reference_near_duplicates(dict(enumerate(texts)))
    # Pairing all twenty blocks would replicate every page to twenty tiles.
    assert tile_row_counts[0] <= 4 * len(texts)


def test_overlap_bound_pruning_preserves_matches_among_templated_pages(
    spark, monkeypatch
):
    rng = random.Random(20)
    template = generate_text(rng, 124)
    # With 120 shared shingles, two pages match if their suffixes total at most 40 words.
    texts = generate_templated_texts(
        rng, template, [11, 29, 29, 30] + [rng.randrange(30, 45) for _ in range(90)]
    )
    texts += [apply_random_edits(rng, text, 2) for text in texts[-10:]]
    rng.shuffle(texts)
    monkeypatch.setattr(tiling, "_BLOCKS_PER_PIECE", 4)
    assert collect_by_doc_id(
        near_duplicate_classes(documents(spark, texts), block_places=3)
    ) == reference_near_duplicates(dict(enumerate(texts)))


def test_partner_limits_count_only_shingles_shared_with_other_components(spark):
    rng = random.Random(21)
    texts = generate_templated_texts(rng, generate_text(rng, 40), range(6)) * 2 + [
        "",
        "alone",
    ]
    docs = documents(spark, texts).selectExpr(
        "doc_id", "doc_id % 6 AS component", "text"
    )
    shingle_sets = list(map(shingles_of, texts))
    expected = {}
    for n, shingles in enumerate(shingle_sets):
        external_shingles = set().union(
            *(other for m, other in enumerate(shingle_sets) if m % 6 != n % 6)
        )
        expected[n] = (
            n,
            len(shingles),
            len(shingles & external_shingles) * 7 // 3 - len(shingles),
        )
    assert collect_by_doc_id(partner_limits(docs, 5, Fraction(3, 4))) == expected
