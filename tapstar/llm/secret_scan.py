"""Incremental secret scanning across all file versions, deduplicated by content hash.

Each distinct text is a blob, identified by its SHA-256. A ledger records which blobs were scanned with which rule
versions, along with the findings. A run scans only the (blob, rule version) pairs missing from the ledger, using one
representative row per blob, and then joins the findings back to every row with that blob. The ledger stores only
the offsets of secrets, never their values.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapstar.llm.secret_rules import RULES, SecretRule
from tapstar.llm.tables import materialise
from tapstar.llm.text import null_to_empty
from tapstar.sources.sinks import AppendOnlyTable

_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_LEDGER_SCHEMA = pa.schema(
    {"blob": pa.binary(), "rules": pa.list_(pa.string()), "findings": _FINDINGS_TYPE}
)


class BlobLedger:
    """An append-only log of completed scans. Each run appends one batch atomically; assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendOnlyTable(spark, path)

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the rule versions applied (``rules``) and their ``findings``."""
        return self.table.read(from_arrow_schema(_LEDGER_SCHEMA))

    def scan(
        self,
        history_df: DataFrame,
        keys: Sequence[str] = ("path", "version"),
        rules: Sequence[SecretRule] = RULES,
    ) -> DataFrame:
        """Scan ``history_df`` and return each row's ``keys``, the hex hash of its ``text`` (``blob``) and ``spans``.

        A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by start, then
        by the order of ``rules``; spans of different kinds may overlap. Findings from other rules are excluded.

        A null text is treated as empty and has no findings. Long texts are not truncated. Null keys and duplicate
        rows are preserved, other columns are ignored, and empty input produces an empty result.
        """
        row_key = F.struct(*keys).alias("holder")
        blob_refs_df = materialise(
            history_df.select(row_key, _content_hash().alias("blob"))
        ).rows
        pending = materialise(self._pending(blob_refs_df, rules))
        if pending.size:
            texts_df = history_df.select(
                row_key,
                _content_hash().alias("blob"),
                F.make_valid_utf8(null_to_empty("text")).alias("text"),
            )
            to_scan_df = _with_pending_rules(
                texts_df, blob_refs_df, pending.rows
            ).where(F.size("rules") > 0)
            entries_df = to_scan_df.mapInArrow(
                partial(_scan_batches, rules=rules), from_arrow_schema(_LEDGER_SCHEMA)
            )
            self.table.write(self.table.next_batch(), entries_df)
        joined_df = blob_refs_df.join(
            materialise(self._spans(rules)).rows, "blob", "left"
        )
        spans = F.coalesce("spans", F.array()).alias("spans")
        return joined_df.select("holder.*", F.lower(F.hex("blob")).alias("blob"), spans)

    def _pending(
        self, blob_refs_df: DataFrame, rules: Sequence[SecretRule]
    ) -> DataFrame:
        """Return each blob that needs a scan, with one row key (``holder``) and its missing rule versions (``rules``)."""
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("scanned"))
        )
        blobs_df = (
            blob_refs_df.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(scanned_df, "blob", "left")
        )
        missing_versions = F.array_except(
            _rule_versions(rules), F.coalesce("scanned", F.array())
        )
        return blobs_df.select("holder", "blob", missing_versions.alias("rules")).where(
            F.size("rules") > 0
        )

    def _spans(self, rules: Sequence[SecretRule]) -> DataFrame:
        findings_df = self.entries().select("blob", F.inline("findings"))
        ranked_df = findings_df.withColumn(
            "rank", F.array_position(_rule_versions(rules), F.col("rule")).cast("int")
        )
        active_by_blob = ranked_df.where(F.col("rank") > 0).groupBy("blob")
        kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")

        def to_span(finding: Column) -> Column:
            kind = F.element_at(kinds, finding["rank"]).alias("kind")
            return F.struct(
                kind, finding["start"].alias("start"), finding["end"].alias("end")
            )

        sorted_findings = F.sort_array(F.collect_set(F.struct("start", "rank", "end")))
        return active_by_blob.agg(F.transform(sorted_findings, to_span).alias("spans"))


def _with_pending_rules(
    texts_df: DataFrame, blob_refs_df: DataFrame, pending_df: DataFrame
) -> DataFrame:
    """Return each row's ``blob`` and ``text`` with the ``rules`` that still need to be applied to it.

    Most rows need the same rules: all on the first run, none on later runs, or one after a rule changes. The most
    common list becomes the default and only the exceptions are joined, which avoids shuffling the texts as long as
    the exceptions are few. Including ``holder`` in the join key avoids skew from heavily duplicated blobs.
    """
    row_rules_df = blob_refs_df.join(pending_df, ["holder", "blob"], "left").withColumn(
        "rules", F.coalesce("rules", F.array())
    )
    default_rules = (
        row_rules_df.groupBy("rules").count().orderBy(F.desc("count")).first().rules
    )
    default_rules = F.lit(default_rules).cast("array<string>")
    joined_df = texts_df.join(
        materialise(
            row_rules_df.where(F.col("rules") != default_rules).distinct()
        ).for_join(),
        ["holder", "blob"],
        "left",
    )
    return joined_df.select(
        "blob", "text", F.coalesce("rules", default_rules).alias("rules")
    )


def _content_hash() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256))


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<string>")


def _scan_batches(
    batches: Iterator[pa.RecordBatch], rules: Sequence[SecretRule]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, findings = batch["text"], [[] for _ in range(batch.num_rows)]
        for rule in rules:
            pending_indices = pc.list_parent_indices(batch["rules"]).filter(
                pc.equal(batch["rules"].flatten(), rule.version)
            )
            # Prefilter with RE2 in one linear pass, so the slower span extraction only runs on matching texts.
            has_match = pc.match_substring_regex(
                (
                    texts
                    if len(pending_indices) == len(texts)
                    else texts.take(pending_indices)
                ),
                rule.pattern,
            )
            for row_index in np.asarray(pending_indices.filter(has_match)):
                findings[row_index] += [
                    (rule.version, *span)
                    for span in rule.spans(texts[row_index].as_py())
                ]
        yield pa.record_batch(
            [batch["blob"], batch["rules"], pa.array(findings, _FINDINGS_TYPE)],
            names=_LEDGER_SCHEMA.names,
        )
