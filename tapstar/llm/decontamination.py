"""Finding documents that hold benchmark items, verbatim or lightly edited, so that they stay out of training.

The benchmark is measured and cut into blocks of bounded size. Each block is broadcast and indexed by its q-grams
in the tasks, and the corpus streams past it without a shuffle. :class:`Tolerance` says what counts as a match.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tapstar.llm.qgrams import QGramIndex, MatchTolerance
from tapstar.llm.tables import document_key, materialise, without
from tapstar.llm.text import null_to_empty
from tapstar.operators.frames import union_all

BLOCK_CHARS = 2_000_000
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
            "edits": pa.int32(),
        }
    )
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """For each row: ``doc_id``, whether it is ``contaminated``, and its ``matches``.

    A match has an ``item_id`` of ``benchmark`` (``item_id``, ``text``), the ``start`` and exclusive ``end`` of the
    passage in code points, and the ``edits`` of its best window. Equal items are each reported.

    Null and empty texts match nothing, on either side, and neither does an empty benchmark. Long texts are
    searched whole. Null ids and repeated rows stay as they are, other columns are ignored, and no documents give
    no rows.
    """
    found = _find_matches(documents, benchmark, tolerance, block_chars)
    return found.select(
        "document.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The rows in which :func:`find_contamination` finds nothing, with all their columns."""
    return without(
        documents,
        _find_matches(documents, benchmark, tolerance, block_chars).where(
            F.size("matches") > 0
        ),
    )


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    block_chars: int,
) -> DataFrame:
    items = (
        benchmark.where(F.length("text") >= tolerance.min_chars)
        .select("item_id", "text")
        .distinct()
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
    )

    def against(block: int) -> DataFrame:
        chosen = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        return documents.select(
            document_key(documents).alias("document"),
            _search_block(chosen, tolerance).alias("matches"),
        )

    found = against(0)
    if n_blocks > 1:
        others = union_all(
            materialise(against(block).where(F.size("matches") > 0)).rows
            for block in range(1, n_blocks)
        )
        more = others.groupBy("document").agg(
            F.flatten(F.collect_set("matches")).alias("more")
        )
        joined = found.join(more, "document", "left")
        found = joined.select(
            "document",
            F.concat("matches", F.coalesce("more", F.array())).alias("matches"),
        )
    return found.withColumn("matches", F.sort_array("matches"))


def _search_block(block: DataFrame, tolerance: MatchTolerance) -> Column:
    """The matches of the column ``text`` with one block of items."""
    shared = block.sparkSession.sparkContext.broadcast(block.toArrow().to_pydict())

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = shared.value["item_id"]
        index = QGramIndex(shared.value["text"], tolerance)
        for texts in batches:
            found = [
                [(ids[item], *place) for item, *place in index.search(text.as_py())]
                for text in texts
            ]
            yield pa.array(found, _MATCHES_TYPE)

    # So marked, the search is not run a second time for a filter on its result.
    return F.arrow_udf(search, from_arrow_type(_MATCHES_TYPE)).asNondeterministic()(
        F.make_valid_utf8(null_to_empty("text"))
    )
