"""Map positional record fields to named columns.

A record is an array of string ``fields`` in its source file's column order. Column positions are
resolved once per header, so each record needs only one array lookup per column.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapstar.functions.sql_text import literal, quoted
from tapstar.vocabulary import BATCH, LINEAGE, PERIOD, SOURCE_FILE

# The columns known to occur in ridership files.
KNOWN_COLUMNS = (
    "jour",
    "code_stif_trns",
    "code_stif_res",
    "code_stif_arret",
    "libelle_arret",
    "id_refa_lda",
    "lda",
    "id_zdc",
    "ida",
    "code_stif_ligne",
    "libelle_ligne",
    "id_groupoflines",
    "id_groupofligne",
    "categorie_titre",
    "nb_vald",
    "cat_jour",
    "trnc_horr_60",
    "pourc_validations",
    "pourcentage_validations",
)

_RESERVED_NAME_PATTERN = re.compile(f"_*(?:{'|'.join((*LINEAGE, BATCH))})")


def escape_column_name(name: str) -> str:
    """Return the output name for a source column, which is usually unchanged.

    An underscore is added to avoid collisions with reserved ingestion columns and SQL ``${variable}`` substitution.
    """
    return (
        f"_{name}"
        if _RESERVED_NAME_PATTERN.fullmatch(name)
        else re.sub(r"\$(_*\{)", r"$_\1", name)
    )


@dataclass(frozen=True)
class RecordLayout:
    """Projects records onto the columns in ``names`` (null if missing from a file), plus source file and period."""

    names: Sequence[str]

    def locate(self, headers_df: DataFrame) -> DataFrame:
        """Add ``positions``, the index of each requested column in the header's ``columns``."""
        positions = ", ".join(_column_index_sql(literal(name)) for name in self.names)
        return headers_df.withColumn("positions", F.expr(f"array({positions})"))

    def select(self, records_df: DataFrame) -> DataFrame:
        """Select the output columns from ``records_df``, which must include the columns added by :meth:`locate`."""
        return records_df.selectExpr(
            *self._columns(), f"file_name AS {SOURCE_FILE}", f"period_label AS {PERIOD}"
        )

    def _columns(self) -> list[str]:
        return [
            f"get(fields, positions[{index}]) AS {quoted(escape_column_name(name))}"
            for index, name in enumerate(self.names)
        ]


@dataclass(frozen=True)
class UnifiedRecordLayout(RecordLayout):
    """A fixed, lossless layout shared by all datasets.

    Unmapped fields go to ``extra_columns`` as ``name=value`` pairs, sorted by name and joined by ``|``.
    """

    names: Sequence[str] = KNOWN_COLUMNS

    def locate(self, headers_df: DataFrame) -> DataFrame:
        extra_names = f"sort_array(array_except(columns, array({', '.join(map(literal, self.names))})))"
        extra_positions = f"transform({extra_names}, name -> named_struct('name', name, 'at', {_column_index_sql('name')}))"
        return super().locate(headers_df).withColumn("others", F.expr(extra_positions))

    def _columns(self) -> list[str]:
        pairs = "transform(others, other -> other.name || '=' || get(fields, other.at))"
        extra_columns = (
            f"if(size(others) > 0, nullif(array_join({pairs}, '|'), ''), NULL)"
        )
        return ["dataset", *super()._columns(), f"{extra_columns} AS extra_columns"]


def _column_index_sql(name: str) -> str:
    return f"int(array_position(columns, {name})) - 1"
