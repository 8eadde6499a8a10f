"""Exact edit-distance join using segment matching (Li, Deng, Wang and Feng, PVLDB 2011).

If a name is split into k + 1 segments, k edits leave at least one segment intact and close to its
original position. A text therefore only needs comparing with the names that share a segment with
it. Common words such as SAINT produce oversized buckets. Instead of joining those, the shared
segment is removed and the remainder is split again, until every bucket is small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapstar.operators.frames import union_all
from tapstar.operators.joins import lookup
from tapstar.session import checkpoint

MAX_BUCKET_SIZE = 128


def edit_distance_join(
    texts: DataFrame,
    names: DataFrame,
    max_edits: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all (``text``, ``name``, ``distance``) matches with a Levenshtein distance of at most ``max_edits``.

    ``texts`` and ``names`` each have one column of distinct values. Both are read more than once.
    """
    probes = texts.toDF("text").withColumns(
        {"rest": F.col("text"), "bucket": F.lit("")}
    )
    entries = names.toDF("name").withColumns(
        {"rest": F.col("name"), "bucket": F.lit("")}
    )
    name_segments = [(0, segment, 0) for segment in range(max_edits + 1)]
    candidates = []
    while True:
        probes = _explode_segment_buckets(
            probes, _candidate_segments(max_edits), max_edits
        )
        entries = _explode_segment_buckets(entries, name_segments, max_edits)
        oversized_buckets = checkpoint(
            entries.where(F.length("rest") > max_edits)
            .groupBy("bucket")
            .count()
            .where(F.col("count") > max_bucket_size)
        )
        small_bucket_entries = lookup(
            entries, "bucket", oversized_buckets, "bucket", "anti"
        )
        candidates.append(
            probes.join(small_bucket_entries, "bucket").select("text", "name")
        )
        if oversized_buckets.isEmpty():
            break
        probes = checkpoint(
            lookup(probes, "bucket", oversized_buckets, "bucket", "semi").distinct()
        )
        entries = checkpoint(
            lookup(
                entries, "bucket", probes.select("bucket").distinct(), "bucket", "semi"
            )
        )

    scored_pairs = union_all(candidates).withColumn(
        "distance", F.levenshtein("text", "name", max_edits)
    )
    return scored_pairs.where(F.col("distance") >= 0).distinct()


def _candidate_segments(max_edits: int) -> list[tuple[int, int, int]]:
    """List the possible positions of an intact segment in a text as (length difference, segment index, shift).

    At least one intact segment has no more edits on either side of it than there are segments on that side.
    """
    offsets = range(-max_edits, max_edits + 1)
    return [
        (length_diff, segment, shift)
        for length_diff in offsets
        for segment in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]


def _explode_segment_buckets(
    df: DataFrame, segments: list[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Explode to one row per segment, removing the segment from ``rest`` and hashing it into ``bucket``."""
    length_diff, segment, shift = (F.col("cut")[index] for index in range(3))
    length = F.length("rest") - length_diff

    def segment_offset(segment_index: Column) -> Column:
        return F.floor(length * segment_index / (max_edits + 1)).cast("int")

    start = segment_offset(segment) + shift + 1
    size = segment_offset(segment + 1) - segment_offset(segment)
    bucket = F.hex(
        F.xxhash64("bucket", length, segment, F.substring("rest", start, size))
    )
    return (
        df.withColumn("cut", F.explode(F.lit([list(spec) for spec in segments])))
        .where((length >= 0) & (start >= 1) & (start + size <= F.length("rest") + 1))
        .withColumns(
            {"bucket": bucket, "rest": F.overlay("rest", F.lit(""), start, size)}
        )
        .drop("cut")
    )
