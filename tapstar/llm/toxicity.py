"""Toxicity scoring with a sparse logistic regression over hashed words, stems, bigrams and skip-grams.

Labelled texts are hash-partitioned into shards of bounded size. Each task trains on one shard with FTRL-proximal,
scaling each feature by its log-count ratio in that shard, and the shard models are averaged, weighted by example
count. The L1 penalty leaves few non-zero weights, at most ``N_FEATURES``, so the model is broadcast and a corpus
is scored in one pass without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapstar.llm.ftrl import FtrlModel, log_count_ratios, sigmoid
from tapstar.llm.tables import materialise
from tapstar.llm.text import null_to_empty
from tapstar.llm.word_features import INTERCEPT, N_FEATURES, extract_features

# Small enough to broadcast the labels, so joining them to their texts does not shuffle the corpus.
MAX_EXAMPLES = 150_000
SHARD_BYTES = 32 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model, stored as hashed feature indices and their weights."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(cls, weights: DataFrame) -> "ToxicityModel":
        """Load a model from a DataFrame with ``feature`` and ``weight`` columns, as returned by :meth:`to_table`."""
        table = weights.toArrow().sort_by("feature")
        return cls(table["feature"].to_numpy(), table["weight"].to_numpy())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame that can be saved."""
        return spark.createDataFrame(
            pa.table({"feature": self.features, "weight": self.weights})
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the full text is toxic, for each row.

        The score depends only on the text; a null or empty text gets the intercept-only score. Null ids and
        duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
        """
        model_broadcast = documents.sparkSession.sparkContext.broadcast(
            (self.features, self.weights)
        )

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(N_FEATURES, np.float32)
            weights[model_broadcast.value[0]] = model_broadcast.value[1]
            for texts in batches:
                margins = [
                    weights.take(extract_features(text.as_py())).sum() for text in texts
                ]
                yield pa.array(sigmoid(np.array(margins, np.float64)))

        return documents.select(
            "doc_id",
            F.arrow_udf(score_batches, "double")(_sanitized_text()).alias("score"),
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    learner: FtrlModel = FtrlModel(),
    max_examples: int = MAX_EXAMPLES,
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Labels are downsampled to about ``max_examples`` by a hash of the id if there are more than that. An id with
    conflicting labels counts as toxic, null ids and labels are ignored, and each duplicate document is a separate
    training example. With no training examples, every score is 0.5.
    """
    toxic = F.col("toxic").cast("int")
    valid_labels = (
        labels.where(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    sample = materialise(
        valid_labels.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
            < max_examples
        )
    )
    labelled = documents.select("doc_id", _sanitized_text().alias("text")).join(
        sample.for_join(), "doc_id"
    )
    examples, n_examples, n_bytes = materialise(labelled)
    n_shards = math.ceil(max(n_bytes, 1) / shard_bytes)

    def fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_rows, targets = [], []
        for batch in batches:
            feature_rows += (extract_features(text.as_py()) for text in batch["text"])
            targets += batch["toxic"].to_pylist()
        if feature_rows:
            scales = log_count_ratios(feature_rows, targets, N_FEATURES)
            scales[INTERCEPT] = 1
            weights = (
                learner.fit(feature_rows, targets, N_FEATURES, scales).astype(
                    np.float64
                )
                * len(feature_rows)
                / n_examples
            )
            features = np.flatnonzero(weights)
            yield pa.record_batch(
                [features, weights[features]], names=["feature", "weight"]
            )

    shard_id = F.pmod(F.hash("doc_id"), F.lit(n_shards))
    sharded = examples.repartitionById(n_shards, shard_id).sortWithinPartitions(
        "doc_id", "text"
    )
    shard_weights = sharded.select("toxic", "text").mapInArrow(
        fit_shard, "feature long, weight double"
    )
    return ToxicityModel.from_table(
        shard_weights.groupBy("feature").agg(F.sum("weight").alias("weight"))
    )


def _sanitized_text() -> Column:
    return F.make_valid_utf8(null_to_empty("text"))
