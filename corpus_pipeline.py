"""Pipeline from raw documents to packed training sequences, built on the ``tapstar.llm`` operators.

Each stage takes a session, the output of the previous stage, and the input table directory. Every stage but
the last preserves its input columns, whatever their names. Empty input produces empty output at every stage.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapstar.llm.decontamination import drop_contaminated
from tapstar.llm.line_dedup import restore_document_schema, dedup_lines
from tapstar.llm.packing import pack_documents
from tapstar.llm.quality_rules import filter_by_quality
from tapstar.llm.queries import pretraining_cutter
from tapstar.llm.simhash import drop_near_duplicates
from tapstar.llm.tables import materialise
from tapstar.sources.inputs import read_table
from tapstar.sources.sinks import scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality threshold, including null and empty texts. Duplicates get the same result."""
    return filter_by_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five documents from all but the last document, and recompute ``n_chars``.

    Every row is kept, even if all its text is removed. Null text stays null; rows with the same id count once.
    """
    deduped_df = restore_document_schema(dedup_lines(docs), docs.columns)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash cluster (four-word shingles, linked at Hamming distance 4 or less).

    Null texts and texts with no words form one cluster. Rows with the same id and text count as one document
    and are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` table passage. Null texts are kept; duplicates get the same result."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token chunk, with its ``ids`` and its position in a sequence of at most 2048 tokens.

    Null or empty text yields only the end-of-document token. Duplicate rows are packed separately.
    """
    return pack_documents(docs, pretraining_cutter(spark))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result in the shared directory.

    Intermediate results are deleted; only the final output is kept.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for _, stage in filter_stages:
            docs = stack.enter_context(scratch_table(stage(spark, docs, sf_dir)))
        return materialise(final_stage(spark, docs, sf_dir)).rows
