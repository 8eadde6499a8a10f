"""Reference data for stops, lines and operators: appended snapshots deduplicated to one current row per entity.

Every load appends a full snapshot, so entities are duplicated and stale versions can be resent.
Entities missing from later snapshots are retained, since historical validations still reference them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapstar.functions.labels import upper_label
from tapstar.functions.numbers import finite_number, strict_int
from tapstar.operators.ranking import deduplicate_by_precedence
from tapstar.vocabulary import INGESTED_AT

# Landing zone folders that receive the snapshots.
STOPS_FOLDER = "referentiel_arrets"
LINES_FOLDER = "referentiel_lignes"

ACTIVE = "ACTIVE"


class SourceColumn(NamedTuple):
    """A raw column and its parser. Snapshots keep their source types, so IDs may arrive as numbers."""

    column: str
    read: Callable[[Column], Column] = lambda value: value
    type: str = "string"

    def expression(self) -> Column:
        """Cast the column to its expected type and apply the parser."""
        return self.read(F.col(self.column).try_cast(self.type))


@dataclass(frozen=True, eq=False)
class RegisterTable:
    """The specification of a reference table.

    ``columns`` defines the clean columns, ``id`` first. Deduplication keeps each entity's highest row
    by ``ranks``; the clean values break ties, so the result never depends on row order.
    """

    input_table: str
    landing_file: str
    raw_table: str
    clean_table: str
    columns: Mapping[str, SourceColumn]
    ranks: Mapping[str, SourceColumn]

    @property
    def precedence(self) -> list[str]:
        """The columns of :meth:`candidates` used to rank duplicates, in priority order."""
        return [name for name in {**self.ranks, **self.columns} if name != "id"]

    @cached_property
    def _expressions(self) -> list[Column]:
        return [
            source.expression().alias(name)
            for name, source in {**self.columns, **self.ranks}.items()
        ]

    def candidates(
        self, raw_df: DataFrame, *passthrough_columns: Column | str
    ) -> DataFrame:
        """Select the clean columns, ranking columns and ``passthrough_columns`` of every raw row."""
        return raw_df.select(*self._expressions, *passthrough_columns)

    def winners(
        self, candidates: DataFrame, within: Sequence[str] = (), **extra_columns: Column
    ) -> DataFrame:
        """Deduplicate on ``id`` and the ``within`` columns, keeping the highest-ranked row."""
        precedence = [name for name in self.precedence if name not in within]
        return deduplicate_by_precedence(
            candidates, ["id", *within], precedence, **extra_columns
        )

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest version of each entity."""
        return self.winners(self.candidates(raw_df)).select(*self.columns)

    def clean_snapshots(self, raw_df: DataFrame) -> DataFrame:
        """Return one row per entity and snapshot, with the snapshot's ``_ingested_at``."""
        return self.winners(self.candidates(raw_df), within=[INGESTED_AT]).select(
            INGESTED_AT, *self.columns
        )


_LATEST_LOAD_RANK = {INGESTED_AT: SourceColumn(INGESTED_AT, type="timestamp")}


def _build_stop_level_spec(
    prefix: str,
    *,
    centroid: bool = False,
    mode: str = "mode",
    **extra_columns: SourceColumn,
) -> dict[str, Mapping[str, SourceColumn]]:
    """Build the columns and ranks for one of the four stop levels, whose raw column names differ by prefix."""
    suffix = "_centroide" if centroid else ""
    version = SourceColumn(f"{prefix}version", strict_int)
    modified_at = SourceColumn(f"{prefix}changed", type="timestamp")
    columns = {
        "id": SourceColumn(f"{prefix}id"),
        "version": version,
        "nom": SourceColumn(f"{prefix}name", F.trim),
        f"x_lambert93{suffix}": SourceColumn(f"{prefix}xepsg2154", finite_number),
        f"y_lambert93{suffix}": SourceColumn(f"{prefix}yepsg2154", finite_number),
        "commune": SourceColumn(f"{prefix}town", F.trim),
        "code_insee_commune": SourceColumn(f"{prefix}postalregion"),
        mode: SourceColumn(f"{prefix}type", F.trim),
        **extra_columns,
        "derniere_modification": modified_at,
    }
    # Compare versions numerically first: as strings, "9" would sort after "10".
    ranks = {
        "version": version,
        "_version_text": SourceColumn(version.column),
        "derniere_modification": modified_at,
    }
    return {"columns": columns, "ranks": {**ranks, **_LATEST_LOAD_RANK}}


OPERATOR_STOPS = RegisterTable(
    input_table="operator_stops",
    landing_file=f"{STOPS_FOLDER}/arrets-transporteur.parquet",
    raw_table="arrets_transporteur",
    clean_table="arret_transporteur",
    **_build_stop_level_spec(
        "art",
        zone_tarifaire=SourceColumn("artfarezone"),
        arret_reference_id=SourceColumn("arrid"),
        geopoint=SourceColumn("artgeopoint", type="binary"),
    ),
)
REFERENCE_STOPS = RegisterTable(
    input_table="reference_stops",
    landing_file=f"{STOPS_FOLDER}/arrets.parquet",
    raw_table="arrets_reference",
    clean_table="arret_reference",
    **_build_stop_level_spec(
        "arr",
        zone_tarifaire=SourceColumn("arrfarezone"),
        zone_arrets_id=SourceColumn("zdaid"),
        geopoint=SourceColumn("arrgeopoint", type="binary"),
    ),
)
STOP_AREAS = RegisterTable(
    input_table="stop_areas",
    landing_file=f"{STOPS_FOLDER}/zones-d-arrets.parquet",
    raw_table="zones_arrets",
    clean_table="zone_arrets",
    **_build_stop_level_spec(
        "zda", centroid=True, zone_correspondance_id=SourceColumn("zdcid")
    ),
)
INTERCHANGE_ZONES = RegisterTable(
    input_table="interchange_zones",
    landing_file=f"{STOPS_FOLDER}/zones-de-correspondance.parquet",
    raw_table="zones_correspondance",
    clean_table="zone_correspondance",
    **_build_stop_level_spec("zdc", centroid=True, mode="mode_dominant"),
)
LINES = RegisterTable(
    input_table="transit_lines",
    landing_file=f"{LINES_FOLDER}/referentiel-des-lignes.parquet",
    raw_table="lignes",
    clean_table="ligne",
    columns={
        "id": SourceColumn("id_line"),
        "nom": SourceColumn("name_line", F.trim),
        "nom_court": SourceColumn("shortname_line", F.trim),
        "mode": SourceColumn("transportmode", F.trim),
        "sous_mode": SourceColumn("transportsubmode", F.trim),
        "transporteur_id": SourceColumn("operatorref", F.trim),
        "transporteur_nom": SourceColumn("operatorname", F.trim),
        "reseau_commercial": SourceColumn("networkname", F.trim),
        "groupe_lignes_id": SourceColumn("id_groupoflines"),
        "date_debut_activation": SourceColumn("valid_fromdate", type="date"),
        "date_fin_activation": SourceColumn("valid_todate", type="date"),
        "statut": SourceColumn("status", upper_label),
    },
    # Lines are not versioned; an active record takes precedence over any other status, even a newer one.
    ranks={
        "_is_active": SourceColumn(
            "status", lambda status: F.upper(status).eqNullSafe(ACTIVE)
        ),
        **_LATEST_LOAD_RANK,
    },
)
OPERATORS = RegisterTable(
    input_table="transit_operators",
    landing_file=f"{LINES_FOLDER}/liste-transporteurs.parquet",
    raw_table="transporteurs",
    clean_table="transporteur",
    columns={
        "id": SourceColumn("operatorref", F.trim),
        "nom": SourceColumn("operatorname", F.trim),
        "ville": SourceColumn("town", F.trim),
        "telephone": SourceColumn("phone", F.trim),
        "site_web": SourceColumn("url", F.trim),
        "email": SourceColumn("email", F.trim),
    },
    ranks=_LATEST_LOAD_RANK,
)
REGISTER_TABLES = (
    OPERATOR_STOPS,
    REFERENCE_STOPS,
    STOP_AREAS,
    INTERCHANGE_ZONES,
    LINES,
    OPERATORS,
)
