"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints that differ in few bits."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapstar.llm.batches import iter_lists
from tapstar.llm.components import connected_components, relabel
from tapstar.llm.pigeonring import (
    FINGERPRINT_BITS,
    MAX_BUCKET_SIZE,
    find_spanning_edges,
)
from tapstar.llm.tables import document_key, materialise, without
from tapstar.llm.text import ascii_lower, evaluate_once, words

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_MAX_BATCH_HASHES = 60_000


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and the ``document`` key for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. The search is exact. Fingerprints are deduplicated before the search,
    so exact copies add nothing to its cost.

    Null texts and texts without words have fingerprint zero and are clustered normally. Long texts are not
    truncated, and duplicate rows are preserved. Null ids sort last, so ``component_id`` is null only if every id
    in the cluster is null. Other columns are ignored, and empty input returns an empty result.
    """
    return _cluster_documents(
        documents, shingle_words, max_distance, max_bucket_size
    ).select(
        "document.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "document",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`cluster_near_duplicates` cluster, with all its columns.

    Rows with the same id and text count as one document and are kept or dropped together.
    """
    clusters = _cluster_documents(
        documents, shingle_words, max_distance, MAX_BUCKET_SIZE
    )
    return without(documents, clusters.where(F.col("document") != F.col("first")))


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each ``document`` key with its ``fingerprint``, the bitwise strict majority of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` ASCII-lowercased words joined by spaces. Repeated shingles count every time,
    and a text with fewer words forms a single shingle.
    """

    def hash_shingles(tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                F.array_join(F.slice(tokens, start, shingle_words), " ")
            ),
        )
        return F.when(F.size(tokens) > 0, hashes).otherwise(F.array())

    shingle_hashes = evaluate_once(words(ascii_lower(F.col("text"))), hash_shingles)
    hashed = documents.select(
        document_key(documents).alias("document"), shingle_hashes.alias("hashes")
    )
    return hashed.mapInArrow(
        _fingerprint_batches,
        StructType([hashed.schema["document"]]).add("fingerprint", "long"),
    )


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each ``document`` key with its ``fingerprint`` and its cluster's representative document, ``first``."""
    fingerprints = materialise(compute_fingerprints(documents, shingle_words)).rows
    components = connected_components(
        find_spanning_edges(
            fingerprints.select("fingerprint"), max_distance, max_bucket_size
        )
    )
    clustered = relabel(
        fingerprints.withColumn("group", F.col("fingerprint")), "group", components
    )

    nulls_last_key = F.struct(F.col("document.doc_id").isNull(), "document")
    cluster_stats = clustered.groupBy("group").agg(
        F.min(nulls_last_key)["document"].alias("first"), F.count("*").alias("size")
    )
    representatives = materialise(cluster_stats.where(F.col("size") > 1).drop("size"))
    return clustered.join(representatives.for_join(), "group", "left").withColumn(
        "first", F.coalesce("first", "document")
    )


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = np.array(
            [_majority_bits(hashes) for hashes in iter_lists(batch["hashes"])], bool
        )
        yield pa.record_batch(
            [batch["document"], np.packbits(bits).view(np.int64)],
            names=["document", "fingerprint"],
        )


def _majority_bits(hashes: np.ndarray) -> np.ndarray:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _MAX_BATCH_HASHES):
        bits = np.unpackbits(hashes[start : start + _MAX_BATCH_HASHES].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
