"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence
from string import ascii_lowercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

PYTHON_PLAN_NODE_PATTERN = "Python|Pandas|Arrow"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "address bin bucket counts document drops fingerprint group hashes holder host item kept line_hash matches "
    "others path position residual row rule score size toxic verdict words a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words interspersed with stop words. Texts from different seeds share no passages."""
    rng = random.Random(seed)

    def random_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))

    return " ".join(
        rng.choice(["the", "of", "and"]) if i % 4 == 1 else random_word()
        for i in range(n_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, non-ASCII and very long texts, plus a duplicate row, a duplicate ID and null IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c\n"),
        (904, "ÉCOLE İstanbul ΟΔΟΣ 🙂 é no break \x00 <|endoftext|>"),
        (905, "\n".join(generate_text(9000 + line, 50) for line in range(1400))),
        (906, generate_text(906, 40)),
        (906, generate_text(906, 40)),
        (907, generate_text(907, 40)),
        (907, generate_text(908, 40)),
        (None, generate_text(909, 40)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS``, each with its own name as a literal value."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def given(folder: str, name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of an input table as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def reference_connected_components(nodes: Iterable, edges: Iterable[Sequence]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components
