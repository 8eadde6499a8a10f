"""Dimension tables of the star schema."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapstar import vocabulary
from tapstar.functions.dates import SATURDAY, SUNDAY, is_weekend
from tapstar.functions.labels import upper_label
from tapstar.operators.frames import create_literal_df, union_all
from tapstar.vocabulary import FARES, FIRST_DAY, STOP, ZONE

CALENDAR_TABLE = "dim_temps"
PLACE_TABLE = "dim_arret_ou_zone"
LINE_TABLE = "dim_ligne"
OPERATOR_TABLE = "dim_transporteur"
FARE_TABLE = "dim_titre_transport"

# Each dimension's business key.
DIMENSION_PRIMARY_KEYS = {
    CALENDAR_TABLE: "jour",
    PLACE_TABLE: "id",
    LINE_TABLE: "id_groupe_lignes",
    OPERATOR_TABLE: "id",
    FARE_TABLE: "categorie_titre",
}

CALENDAR_HORIZON_DAYS = 365

# Special day types: public holidays and bridge days, and school vacations.
_HOLIDAY_KINDS = ("FERIE", "PONT")
_VACATION_KIND = "VACANCES"


def calendar(spark: SparkSession, run_date: date | None) -> DataFrame:
    """Build the date dimension from ``FIRST_DAY`` to one year after ``run_date``; empty if ``run_date`` is None."""
    n_days = (
        max((run_date - FIRST_DAY).days + CALENDAR_HORIZON_DAYS + 1, 0)
        if run_date
        else 0
    )
    day = F.date_add(F.lit(FIRST_DAY), F.col("id").cast("int"))
    return spark.range(n_days, numPartitions=1).select(
        day.alias("jour"),
        F.year(day).alias("annee"),
        F.month(day).alias("mois"),
        F.dayofweek(day).alias("jour_semaine"),
        F.date_format(day, "EEEE").alias("nom_jour_semaine"),
        is_weekend(day).alias("est_weekend"),
    )


def day_category(day: Column, is_holiday: Column, is_vacation: Column) -> Column:
    """Map a date to the day category used by the hourly profiles."""
    weekday = F.dayofweek(day)
    saturday_category = F.when(is_vacation, vocabulary.VACATION_SATURDAY).otherwise(
        vocabulary.TERM_SATURDAY
    )
    workday_category = F.when(is_vacation, vocabulary.VACATION_WORKDAY).otherwise(
        vocabulary.TERM_WORKDAY
    )
    return (
        F.when(is_holiday | (weekday == SUNDAY), vocabulary.SUNDAY_OR_HOLIDAY)
        .when(weekday == SATURDAY, saturday_category)
        .otherwise(workday_category)
    )


def categorise_days(days: DataFrame, special_days: DataFrame) -> DataFrame:
    """Return each calendar day with ``is_holiday``, ``is_vacation`` and its day category ``cat_jour``.

    Date ranges are clipped to the calendar, exploded and grouped by day. This avoids a range join,
    and duplicate or overlapping ranges do not affect the result.
    """
    start = F.greatest("first_day", days.agg(F.min("jour")).scalar())
    end = F.least(F.coalesce("last_day", "first_day"), days.agg(F.max("jour")).scalar())
    special_day_flags = (
        special_days.dropna(subset="first_day")
        .select(
            start.alias("start"), end.alias("end"), upper_label("kind").alias("kind")
        )
        .select(
            F.explode(
                F.when(F.col("start") <= F.col("end"), F.sequence("start", "end"))
            ).alias("jour"),
            "kind",
        )
        .groupBy("jour")
        .agg(
            F.bool_or(F.col("kind").isin(*_HOLIDAY_KINDS)).alias("is_holiday"),
            F.bool_or(F.col("kind") == _VACATION_KIND).alias("is_vacation"),
        )
    )
    flagged = days.select("jour").join(special_day_flags, "jour", "left").fillna(False)
    return flagged.withColumn(
        "cat_jour",
        day_category(F.col("jour"), F.col("is_holiday"), F.col("is_vacation")),
    )


def with_day_category(
    df: DataFrame, categories: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``cat_jour`` by joining on date, dropping dates outside the calendar unless ``how`` is ``left``.

    The calendar has 365 narrow rows per year regardless of data volume, so it is safe to broadcast. The join is
    null-safe because plain equality would make Spark push a null filter below the cleaning and parse every date twice.
    """
    category_lookup = F.broadcast(
        categories.select(F.col("jour").alias("_day"), "cat_jour")
    )
    return df.join(category_lookup, F.col("jour").eqNullSafe(F.col("_day")), how).drop(
        "_day"
    )


def stops_and_zones(stops: DataFrame, zones: DataFrame) -> DataFrame:
    """Union reference stops and interchange zones into one dimension, since a rail key may refer to either.

    The two id ranges overlap. An id present in both yields two rows, distinguished by ``granularite``.
    """
    aligned_zones = zones.withColumnsRenamed(
        {
            "mode_dominant": "mode",
            "x_lambert93_centroide": "x_lambert93",
            "y_lambert93_centroide": "y_lambert93",
        }
    )
    places = union_all(
        [
            stops.withColumn("granularite", F.lit(STOP)),
            aligned_zones.withColumn("granularite", F.lit(ZONE)),
        ]
    )
    return places.select(
        "id",
        "nom",
        "commune",
        "code_insee_commune",
        "mode",
        "zone_tarifaire",
        "x_lambert93",
        "y_lambert93",
        "granularite",
    )


def administrative_lines(lines: DataFrame) -> DataFrame:
    """Build the line dimension with one row per administrative line, the join key used by validations.

    An administrative line may group several commercial lines; all attributes come from the one with the smallest id.
    """
    line_attributes = F.struct(
        F.col("id").alias("id_ligne_commerciale_exemple"),
        "nom",
        "nom_court",
        "mode",
        "sous_mode",
        "transporteur_id",
        "reseau_commercial",
        "statut",
    )
    return (
        lines.where(F.col("groupe_lignes_id").isNotNull())
        .groupBy(F.col("groupe_lignes_id").alias("id_groupe_lignes"))
        .agg(F.min(line_attributes).alias("example"))
        .select("id_groupe_lignes", "example.*")
    )


def fares(spark: SparkSession) -> DataFrame:
    """Build the fare dimension from the documented fare categories and their descriptions."""
    return create_literal_df(
        spark, FARES.items(), "categorie_titre string, description string"
    ).coalesce(1)
