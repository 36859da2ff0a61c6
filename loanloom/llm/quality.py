"""Reject documents whose text statistics are outliers for their language and source.

Two base rules reject documents that are too short or too repetitive to score. The remaining documents' statistics are
transformed to be approximately normal and scored against their group's minimum covariance determinant estimate, which
is robust to outliers. No step runs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.corpus import (
    WORD_PATTERN,
    left_join_lookup,
    null_safe_join_key,
    texts,
)
from loanloom.llm.robust_covariance import MinCovDetEstimator, chi_square_quantile
from loanloom.operators.frames import union_all
from loanloom.workspace import checkpoint, releasing_checkpoints

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Maps each feature expression to its sampling variance for a text of that size, under Poisson and binomial models.
# Repeated words occur six at a time (two trigrams). Repetition ratios are smoothed by padding the denominator, so a
# single repeat does not get a short text rejected.
FEATURES = {
    "ln(word_chars / n_words)": "1 / word_chars",
    "sqrt(n_symbols / n_words)": "1 / (4 * n_words)",
    "asin(sqrt(n_dup_lines / (n_lines + 5)))": "1 / (4 * (n_lines + 5))",
    "asin(sqrt(n_repeat_words / (n_words + 50)))": "6 / (4 * (n_words + 50))",
}

# Sorting makes duplicate trigrams adjacent, which keeps the cost at O(n log n) even for very long texts.
_SORTED_TRIGRAMS_EXPR = """sort_array(transform(
    slice(words, 1, greatest(size(words) - 2, 0)),
    (word, at) -> named_struct('key', xxhash64(word, words[at + 1], words[at + 2]), 'at', at)))"""
_REPEATED_WORD_COUNT_EXPR = """size(array_distinct(flatten(transform(
    filter(windows, (w, i) -> w.key = get(windows, i - 1).key OR w.key = get(windows, i + 1).key),
    w -> array(w.at, w.at + 1, w.at + 2)))))"""


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the ``COUNT_COLUMNS`` computed over each document's full text.

    Only lines containing a word are counted, and a line is a duplicate if it equals an earlier one. A word counts as
    repeated if it is part of a trigram that occurs more than once in the text.
    """
    tokenized = texts(docs, "lang", "source").withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(_REPEATED_WORD_COUNT_EXPR),
    }
    return tokenized.withColumn("windows", F.expr(_SORTED_TRIGRAMS_EXPR)).select(
        "doc_id",
        "lang",
        "source",
        *(count_exprs[name].cast("long").alias(name) for name in COUNT_COLUMNS),
    )


@releasing_checkpoints
def judge_quality(
    docs: DataFrame,
    false_rejections: float = 1e-5,
    support: float = 0.75,
    even_at: float = 60,
) -> DataFrame:
    """Return each document's ``COUNT_COLUMNS``, ``base_failed``, squared Mahalanobis ``distance`` and ``kept`` flag.

    A document is rejected if it fails a base rule or its distance exceeds the ``1 - false_rejections`` chi-square
    quantile. Documents with identical counts are deduplicated before fitting, so copies cannot dominate the estimate.
    Each group's estimate is shrunk towards its language's, which is in turn shrunk towards the corpus's. Shrinkage
    decreases with sample size; at ``even_at`` samples the group and its parent have equal weight. The corpus's mean
    sampling variance is added to each feature's variance, so a near-constant feature does not reject every other value.

    A null language or source forms its own group. A null or empty text has zero counts and fails the base rules, and
    any document that fails them has a null distance. Empty input returns no rows. Each text is processed in a single
    task, in O(n log n) for n words. Null and duplicate ids are handled as in ``deduplicate_documents``.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    doc_stats = checkpoint(compute_text_statistics(docs)).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )

    group_keys = [
        F.lit("all"),
        null_safe_join_key("lang"),
        null_safe_join_key("lang", "source"),
    ]
    valid_docs = doc_stats.filter("NOT base_failed").withColumn(
        "lineage", F.array(*group_keys)
    )
    noise_stddevs = valid_docs.selectExpr(
        *(f"sqrt(avg({variance}))" for variance in FEATURES.values())
    ).first()
    estimator = MinCovDetEstimator(
        [float(f"{stddev or 1:.2g}") for stddev in noise_stddevs], support
    )

    # Multiples of 1/512 sum without floating-point error, so the fit does not depend on row order.
    features = [
        f"round({formula} * 512) / 512 AS x{axis}"
        for axis, formula in enumerate(FEATURES)
    ]
    points = (
        valid_docs.selectExpr("explode(lineage) AS group", *COUNT_COLUMNS)
        .distinct()
        .selectExpr("group", *features)
    )
    estimates = estimator.fit(checkpoint(points))
    lineages = checkpoint(valid_docs.select("lineage").distinct())
    models = estimates.filter(F.col("group") == group_keys[0])
    for level in range(1, len(group_keys)):
        children = lineages.selectExpr(
            f"lineage[{level}] AS group", f"lineage[{level - 1}] AS parent"
        ).distinct()
        models = checkpoint(
            estimator.shrunk(estimates.join(children, "group"), models, even_at)
        )

    doc_features = valid_docs.selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "element_at(lineage, -1) AS group",
        *features,
    )
    scored = estimator.with_distance(
        left_join_lookup(doc_features, models, "group", ["doc_id"])
    )
    is_inlier = F.col("distance") <= chi_square_quantile(
        1 - false_rejections, len(FEATURES)
    )
    return union_all([scored, doc_stats.filter("base_failed")]).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "distance",
        (~F.col("base_failed") & is_inlier).alias("kept"),
    )
