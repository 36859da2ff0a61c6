"""Score documents for toxicity with a small convolutional network, and flag them using per-language thresholds."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.batches import cache_per_worker, slices
from loanloom.llm.corpus import left_join_lookup, null_safe_join_key, texts
from loanloom.llm.text_cnn import TextCnnConfig, TextCnn
from loanloom.workspace import checkpoint, releasing_checkpoints

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 32 * 2**20

_SCORE_BINS = 100
# One in this many labelled documents is held out from training, so that every corpus has calibration data.
_CALIBRATION_FOLDS = 5


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per document. Null labels are dropped, and conflicting labels resolve to toxic."""
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for a deterministic random sample of distinct labelled texts within both limits."""
    hashed_df = docs.select(
        "doc_id",
        F.octet_length("text").alias("bytes"),
        F.xxhash64("text").alias("draw"),
    )
    eligible_df = hashed_df.join(labels, "doc_id").filter(
        (F.pmod("draw", F.lit(_CALIBRATION_FOLDS)) > 0) & (F.col("bytes") <= max_bytes)
    )
    distinct_df = eligible_df.groupBy("draw", "bytes").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("draw", "bytes"))
    limited_df = (
        distinct_df.orderBy("draw", "bytes")
        .limit(max_rows)
        .withColumn("running", cumulative_bytes)
    )
    return limited_df.filter(F.col("running") <= max_bytes).select("doc_id", "label")


def _fit_network(docs: DataFrame, sample: DataFrame, shape: TextCnnConfig) -> TextCnn:
    examples = (
        docs.join(F.broadcast(sample), "doc_id")
        .select("doc_id", "text", "label")
        .toArrow()
        .sort_by("doc_id")
    )
    return TextCnn(shape).fit(
        examples["text"].combine_chunks(), examples["label"].to_numpy()
    )


def train_network(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    shape: TextCnnConfig = TextCnnConfig(),
) -> TextCnn:
    """Train the model that ``classify_toxicity`` would fit with the same arguments, for scoring other texts."""
    docs = texts(docs)
    return _fit_network(
        docs,
        sample_training_data(
            docs, _deduplicate_labels(labels), max_training_rows, max_training_bytes
        ),
        shape,
    )


def score_texts(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Replace the ``text`` column with its ``score``. No other column is passed to the model."""
    get_model = cache_per_worker(docs.sparkSession, lambda: model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2**22):
            yield batch.drop_columns("text").append_column(
                "score", pa.array(get_model().score(batch["text"]))
            )

    return docs.mapInArrow(
        score_batches, docs.drop("text").withColumn("score", F.lit(0.0)).schema
    )


def calibrate_thresholds(
    predictions: DataFrame, prior_documents: int = 50
) -> DataFrame:
    """Return the ``threshold`` that maximises F1 for each ``language`` in ``predictions`` (``score``, ``label``).

    Each language is smoothed with ``prior_documents`` pseudo-counts that follow the distribution over all languages, so
    one with few labels stays near the global threshold. Ties go to the threshold closest to 0.5.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _SCORE_BINS), F.lit(_SCORE_BINS - 1)
    ).alias("bin")
    bin_counts = predictions.groupBy("language", score_bin).agg(
        F.count("*").alias("n"), F.sum("label").alias("toxic")
    )
    bin_counts = checkpoint(bin_counts)
    global_counts = {
        row.bin: row
        for row in bin_counts.groupBy("bin")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .collect()
    }
    prior_weight = prior_documents / max(
        sum(row.n for row in global_counts.values()), 1
    )
    prior_sql = ", ".join(
        f"named_struct('bin', {bin_index}L, 'n', {n * prior_weight}D, 'toxic', {n_toxic * prior_weight}D)"
        for bin_index, n, n_toxic in (
            global_counts.get(i, (i, 0, 0)) for i in range(_SCORE_BINS)
        )
    )
    smoothed_counts = bin_counts.unionByName(
        bin_counts.select("language")
        .distinct()
        .selectExpr("language", f"inline(array({prior_sql}))")
    )

    language_window = Window.partitionBy("language")
    cumulative_window = language_window.orderBy(F.desc("bin"))
    f1 = F.try_divide(
        2 * F.sum("toxic").over(cumulative_window),
        F.sum("n").over(cumulative_window) + F.sum("toxic").over(language_window),
    )
    rank_key = F.struct(F.round("f1", 9), -F.abs(F.col("bin") - _SCORE_BINS / 2), "bin")
    best_bins = (
        smoothed_counts.withColumn("f1", f1)
        .groupBy("language")
        .agg(F.max_by("bin", rank_key).alias("bin"))
    )
    return best_bins.select("language", (F.col("bin") / _SCORE_BINS).alias("threshold"))


@releasing_checkpoints
def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    shape: TextCnnConfig = TextCnnConfig(),
) -> DataFrame:
    """Return each document's full-text ``score`` (0 to 1), its language's ``threshold``, and whether it is ``flagged``.

    ``labels`` has columns ``doc_id`` and ``toxic``. The model is fitted on the driver, on a labelled sample capped at
    ``max_training_rows`` and ``max_training_bytes``. The remaining labelled documents calibrate the thresholds.

    A null text is scored as empty. A null language forms its own group, and a language without labels defaults to a
    threshold of 0.5. Unless both classes are present, every score is the fraction of toxic labels, about 0 if there are
    none. Empty input returns no rows. Long texts are scored without chunking, using a few hundred bytes per word.
    Null and duplicate ids are handled as in ``deduplicate_documents``.
    """
    docs = texts(docs, "lang")
    labels = _deduplicate_labels(labels)
    sample = F.broadcast(
        checkpoint(
            sample_training_data(docs, labels, max_training_rows, max_training_bytes)
        )
    )
    model = _fit_network(docs, sample, shape)

    scored_df = checkpoint(
        score_texts(
            docs.select("doc_id", null_safe_join_key("lang").alias("language"), "text"),
            model,
        )
    )
    thresholds = checkpoint(
        calibrate_thresholds(
            scored_df.join(labels.join(sample, "doc_id", "left_anti"), "doc_id")
        )
    )
    threshold = F.coalesce("threshold", F.lit(0.5))
    return left_join_lookup(scored_df, thresholds, "language", ["doc_id"]).select(
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("flagged"),
    )
