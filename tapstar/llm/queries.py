"""Queries that run each operator on a directory of corpus tables and return per-row results or digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapstar.llm import chat_trees, sharding, toxicity
from tapstar.llm.decontamination import find_contamination
from tapstar.llm.line_dedup import dedup_lines
from tapstar.llm.packing import pack_documents
from tapstar.llm.pieces import DocumentChunker
from tapstar.llm.quality_rules import BASE_THRESHOLDS, evaluate_quality
from tapstar.llm.secret_rules import BASE_RULES
from tapstar.llm.secret_scan import BlobLedger
from tapstar.llm.simhash import cluster_near_duplicates
from tapstar.llm.text import null_to_empty
from tapstar.llm.tokens import get_tokenizer_path
from tapstar.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from tapstar.operators.frames import create_literal_df
from tapstar.session import new_scratch_dir
from tapstar.sources.inputs import read_table

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
TOXICITY_THRESHOLD = 0.7
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
PRETRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0


def url_verdicts(
    spark: SparkSession, input_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, resolving aliases through its links and crawl ``redirects``."""
    return classify_urls(
        read_table(spark, input_dir, "pages"),
        create_literal_df(spark, URL_RULES, RULE_SCHEMA),
        redirects,
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a toxicity model with a third of the labels held out, then score every document."""
    documents = read_table(spark, input_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores_df = toxicity.train_toxicity_model(
        documents, read_table(spark, input_dir, "labels").where(~is_held_out)
    ).score(documents)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's main quality metrics and the thresholds it violates."""
    base_failed = F.arrays_overlap(
        "broken", F.lit([threshold.name for threshold in BASE_THRESHOLDS])
    )
    return evaluate_quality(read_table(spark, input_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("broken", ",").alias("broken"),
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of lines that deduplication drops from each document, and a digest of the remaining text."""
    deduplicated_df = dedup_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Encode conversations as prefix trees, decode them from the tokens, and hash their turns and loss text."""
    tokenizer_path = get_tokenizer_path(CHAT_TOKENIZER)
    decoded_df = chat_trees.decode_conversations(
        chat_trees.build_prefix_trees(conversations, tokenizer_path), tokenizer_path
    )
    turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return decoded_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_tokens",
        "n_shared_tokens",
    )


def document_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards, read them back, and join each document to its shard directory entry."""
    documents = read_table(spark, input_dir, "documents")
    output_dir = output_dir or new_scratch_dir(spark)
    directory_df = sharding.write_shards(documents, output_dir)
    written_df = sharding.read_shards(spark, output_dir, documents.schema).select(
        "doc_id",
        "shard",
        sharding.row_bytes().alias("row_bytes"),
        F.sha2(null_to_empty("text"), 256).alias("text_sha256"),
    )
    shards_df = directory_df.withColumnsRenamed(
        {"n_rows": "shard_rows", "n_bytes": "shard_bytes"}
    )
    return written_df.join(shards_df, "shard").select(
        *written_df.columns, *shards_df.drop("shard").columns
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return pack_documents(
        read_table(spark, input_dir, "documents"),
        pretraining_cutter(spark, with_ids=False),
    )


def pretraining_cutter(spark: SparkSession, with_ids: bool = True) -> DocumentChunker:
    """Create the chunker that splits documents into token chunks for pretraining."""
    return DocumentChunker(
        spark,
        get_tokenizer_path(PRETRAINING_TOKENIZER),
        END_OF_DOCUMENT_ID,
        by_word=True,
        with_ids=with_ids,
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and where they occur."""
    return find_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )


def secret_findings(
    spark: SparkSession, input_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find the secrets in each document. Given a previous run's ``ledger_dir``, scan only new texts and rules."""
    findings_df = BlobLedger(spark, ledger_dir or new_scratch_dir(spark)).scan(
        read_table(spark, input_dir, "documents"), ["doc_id"]
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(read_table(spark, input_dir, "documents"))
    return clusters_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
