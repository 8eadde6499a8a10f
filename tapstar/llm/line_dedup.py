"""Incrementally deduplicate boilerplate lines shared by many documents, such as menus, notices and licences.

Lines are normalised by trimming whitespace and lowercasing ASCII letters. Normalised lines of at least
``min_chars`` code points are stored as 128-bit hashes in a :class:`LineRunStore`. Once a line occurs in
``min_documents`` documents, it is removed from all but one of them, the ``keeper``.

Only hashes are grouped, always with partial aggregation, so even a line that occurs in every document causes no
skew. The module uses only built-in expressions, joins and aggregations.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapstar.functions.sql_text import quoted
from tapstar.llm.line_runs import LineRunStore
from tapstar.llm.tables import document_key, materialise
from tapstar.llm.text import ascii_lower, evaluate_once, lines, strip
from tapstar.session import new_scratch_dir

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def dedup_lines(
    documents: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
) -> DataFrame:
    """Remove common lines from a corpus, keeping each only in the largest ``doc_id`` that contains it.

    The corpus is loaded into a new store in ``batches`` descending id ranges; the batch count does not affect the
    result. Returns for each row: ``doc_id``, ``n_lines``, ``n_dropped``, the remaining ``text``, and ``others``, a
    struct of the other input columns, whatever their names.

    A null or empty text counts as one empty line and is unchanged; a text with every line removed becomes empty.
    Duplicate lines within the keeper are preserved. Rows with the same id count as one document and are all
    returned; null ids sort lowest. Long texts are not truncated, and empty input produces no rows.
    """
    spark = documents.sparkSession
    store = LineRunStore(spark, new_scratch_dir(spark))
    line_hashes = materialise(_explode_line_hashes(documents, min_chars)).rows
    for batch_id, batch_filter in enumerate(_build_batch_filters(line_hashes, batches)):
        store.add(batch_id, line_hashes.where(batch_filter))
    return _drop_common_lines(documents, line_hashes, store.merged(), min_documents)


def dedup_batch(
    documents: DataFrame,
    store: LineRunStore,
    batch_id: int,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Deduplicate the next batch of a corpus like :func:`dedup_lines`, including earlier counts from ``store``.

    A line's keeper comes from the first batch that contained it. Reprocessing the latest batch is idempotent.
    """
    line_hashes = materialise(_explode_line_hashes(documents, min_chars)).rows
    store.add(batch_id, line_hashes)
    return _drop_common_lines(
        documents, line_hashes, store.look_up(line_hashes), min_documents
    )


def restore_document_schema(deduplicated: DataFrame, columns: list[str]) -> DataFrame:
    """Project a deduplication result back to the original input ``columns``."""
    top_level = ("doc_id", "text")
    return deduplicated.select(
        *(
            name if name in top_level else F.col("others")[name].alias(name)
            for name in columns
        )
    )


def _explode_line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    lines_df = documents.select(
        F.inline(F.array(document_key(documents))),
        F.transform(lines("text"), strip).alias("lines"),
    ).select("doc_id", "digest", F.posexplode("lines").alias("position", "line"))
    line_hash = F.unhex(F.left(F.sha2(ascii_lower(F.col("line")), 256), F.lit(32)))
    return (
        lines_df.where(F.length("line") >= min_chars)
        .withColumn("line_hash", line_hash)
        .drop("line")
    )


def _build_batch_filters(line_hashes: DataFrame, batches: int) -> list[Column]:
    """Return filters that split the lines into ``doc_id`` ranges of roughly equal size, in descending order."""
    doc_id = F.col("doc_id")
    quantiles = [step / batches for step in range(1, batches)]
    bounds = sorted(
        set(
            quantiles
            and line_hashes.agg(F.approx_percentile(doc_id, quantiles)).first()[0]
            or []
        ),
        reverse=True,
    )
    if not bounds:
        return [F.lit(True)]
    inner_filters = [
        (doc_id > low) & (doc_id <= high) for high, low in pairwise(bounds)
    ]
    return [
        doc_id > bounds[0],
        *inner_filters,
        (doc_id <= bounds[-1]) | doc_id.isNull(),
    ]


def _drop_common_lines(
    documents: DataFrame,
    line_hashes: DataFrame,
    line_counts: DataFrame,
    min_documents: int,
) -> DataFrame:
    common_lines = materialise(
        line_counts.where(F.col("n_documents") >= min_documents).drop("n_documents")
    )
    duplicates = line_hashes.join(common_lines.for_join(), "line_hash").where(
        ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    )
    drops_df = duplicates.groupBy(F.struct("doc_id", "digest").alias("document")).agg(
        F.collect_set("position").alias("drops")
    )

    other_columns = [
        F.col(quoted(name)) for name in documents.columns if name != "text"
    ]
    keyed_df = documents.select(
        document_key(documents).alias("document"),
        "text",
        F.struct(*other_columns).alias("others"),
    )
    # Use a shuffle hash join built on the drop positions to avoid sorting the document text.
    joined_df = keyed_df.join(drops_df.hint("shuffle_hash"), "document", "left")

    def rebuild_text(text_lines: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), "drops"
        )
        return F.array_join(
            F.transform(positions, lambda position: text_lines[position]), "\n"
        )

    is_unchanged = F.col("drops").isNull()
    return joined_df.select(
        "document.doc_id",
        F.size(lines("text")).cast("long").alias("n_lines"),
        F.when(is_unchanged, 0)
        .otherwise(F.size("drops"))
        .cast("long")
        .alias("n_dropped"),
        F.when(is_unchanged, F.col("text"))
        .otherwise(evaluate_once(lines("text"), rebuild_text))
        .alias("text"),
        "others",
    )
