"""The four ridership datasets, and the rules that normalise ten years of source files to one schema.

Each dataset holds daily counts or hourly profiles for the rail or surface network. Cleaning is a
pure projection: one clean row per raw row and no shuffle. When the publisher renames a column
again, add an alias here and rebuild; the raw tables do not need to be reloaded.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapstar.functions.aliases import Alias, Field
from tapstar.functions.dates import parse_day
from tapstar.functions.labels import fare_category, upper_label
from tapstar.functions.numbers import (
    decimal_comma,
    is_masked,
    numeric_id,
    validation_count,
)
from tapstar.vocabulary import (
    PERIOD,
    RAIL,
    SOURCE_FILE,
    STOP,
    SURFACE,
    UNDETERMINED,
    ZONE,
)

_STOP_KEY = Alias("id_refa_lda", meaning=STOP)
_SHORT_STOP_KEY = Alias("lda", meaning=STOP)
_ZONE_KEY = Alias("id_zdc", meaning=ZONE)
_NUMERIC_KEY = Alias("ida", read=numeric_id, meaning=UNDETERMINED)
_LINE_KEY = Alias("id_groupoflines")
_MISSPELLED_LINE_KEY = Alias("id_groupofligne")

ANY_KEY_FIELD = Field(
    "key",
    (
        _STOP_KEY,
        _SHORT_STOP_KEY,
        _ZONE_KEY,
        _NUMERIC_KEY,
        _LINE_KEY,
        _MISSPELLED_LINE_KEY,
    ),
)
PERCENT_FIELD = Field(
    "pourcentage_validations",
    (
        Alias("pourc_validations", read=decimal_comma),
        Alias("pourcentage_validations", read=decimal_comma),
    ),
)


@dataclass(frozen=True)
class Dataset:
    """A ridership dataset, with its table names and the aliases of its stop or line join key."""

    name: str
    input_table: str
    raw_table: str
    clean_table: str
    network: str
    is_daily: bool
    key: Field

    @property
    def place(self) -> str:
        """The entity name used in column names: ``arret`` (stop) or ``ligne`` (line)."""
        return "arret" if self.network == RAIL else "ligne"

    @property
    def columns_read(self) -> tuple[str, ...]:
        """The source columns used by cleaning."""
        id_columns = (
            "code_stif_trns",
            "code_stif_res",
            f"code_stif_{self.place}",
            f"libelle_{self.place}",
        )
        if self.is_daily:
            return (
                "jour",
                *id_columns,
                *self.key.columns,
                "categorie_titre",
                "nb_vald",
            )
        return (
            *id_columns,
            *self.key.columns,
            "cat_jour",
            "trnc_horr_60",
            *PERCENT_FIELD.columns,
        )

    def clean_columns(self, raw_columns: Collection[str]) -> tuple[Column, ...]:
        """Return the clean table's column expressions for a raw table with ``raw_columns``.

        Aliases missing from the table are skipped. If the table has no alias at all for the join key or
        the percentage field, raise :class:`~tapstar.functions.aliases.MissingAliasError`.
        """
        return _build_clean_columns(self, tuple(raw_columns))

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Convert a raw table or stream to the clean schema. No rows are dropped; unparseable values become null."""
        return raw_df.select(*self.clean_columns(raw_df.columns))

    def usual_raw_values(self) -> dict[str, Column]:
        """Reconstruct some raw columns from the clean row, assuming cleaning did not alter them. Nulls are preserved."""
        expressions = {
            "code_stif_trns": F.col("transporteur_id"),
            "code_stif_res": F.col("reseau_id"),
            f"code_stif_{self.place}": F.col(f"{self.place}_code_stif"),
            f"libelle_{self.place}": F.col(f"{self.place}_libelle"),
        }
        if len(self.key.aliases) == 1:
            expressions[self.key.columns[0]] = F.col(self.key.name)
        if self.is_daily:
            expressions |= {
                "jour": F.date_format("jour", "dd/MM/yyyy"),
                "nb_vald": F.col("nb_validations").cast("string"),
            }
        return expressions


@cache
def _build_clean_columns(
    dataset: Dataset, raw_columns: tuple[str, ...]
) -> tuple[Column, ...]:
    join_key = dataset.key.within(raw_columns)
    entity = dataset.place
    id_columns = [
        F.col("code_stif_trns").alias("transporteur_id"),
        F.col("code_stif_res").alias("reseau_id"),
        F.trim(f"code_stif_{entity}").alias(f"{entity}_code_stif"),
        F.trim(f"libelle_{entity}").alias(f"{entity}_libelle"),
        join_key.value().alias(join_key.name),
    ]
    if dataset.network == RAIL:
        id_columns.append(join_key.meaning().alias("id_jointure_type"))
    lineage_columns = [
        F.lit(dataset.network).alias("mode_reseau"),
        F.col(SOURCE_FILE),
        F.col(PERIOD),
    ]
    if dataset.is_daily:
        return (
            parse_day(F.col("jour")).alias("jour"),
            *id_columns,
            fare_category("categorie_titre").alias("categorie_titre"),
            validation_count(F.col("nb_vald")).alias("nb_validations"),
            is_masked(F.col("nb_vald")).alias("is_truncated"),
            *lineage_columns,
        )
    return (
        *id_columns,
        upper_label("cat_jour").alias("cat_jour"),
        F.trim("trnc_horr_60").alias("tranche_horaire"),
        PERCENT_FIELD.within(raw_columns).value().alias(PERCENT_FIELD.name),
        *lineage_columns,
    )


RAIL_DAILY = Dataset(
    name="NB_FER",
    input_table="rail_daily_raw",
    raw_table="frequentation_ferre_raw",
    clean_table="frequentation_ferre",
    network=RAIL,
    is_daily=True,
    key=Field("id_arret_jointure", (_STOP_KEY, _ZONE_KEY, _NUMERIC_KEY)),
)
SURFACE_DAILY = Dataset(
    name="NB_SURFACE",
    input_table="surface_daily_raw",
    raw_table="frequentation_surface_raw",
    clean_table="frequentation_surface",
    network=SURFACE,
    is_daily=True,
    key=Field("id_ligne_jointure", (_LINE_KEY,)),
)
RAIL_HOURLY = Dataset(
    name="PROFIL_FER",
    input_table="rail_hourly_raw",
    raw_table="profil_ferre_raw",
    clean_table="profil_horaire_ferre",
    network=RAIL,
    is_daily=False,
    key=Field(
        "id_arret_jointure", (_STOP_KEY, _SHORT_STOP_KEY, _ZONE_KEY, _NUMERIC_KEY)
    ),
)
SURFACE_HOURLY = Dataset(
    name="PROFIL_SURFACE",
    input_table="surface_hourly_raw",
    raw_table="profil_surface_raw",
    clean_table="profil_horaire_surface",
    network=SURFACE,
    is_daily=False,
    key=Field("id_ligne_jointure", (_MISSPELLED_LINE_KEY,)),
)
DATASETS = (RAIL_DAILY, SURFACE_DAILY, RAIL_HOURLY, SURFACE_HOURLY)
