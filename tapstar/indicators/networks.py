"""Network-level traffic indicators for the rail and surface networks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapstar.functions.measures import (
    distinct_sketch,
    point_id,
    share_of_group,
    total_validations,
)
from tapstar.indicators.points import (
    POINT_KEY,
    flag_anomalies,
    compute_mean_slot_percents,
    fill_date_gaps,
)
from tapstar.layers.dimensions import with_day_category
from tapstar.operators.grouping import aggregate_non_null_keys
from tapstar.vocabulary import FARES, LINE, RAIL, SURFACE

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# A network is disrupted when at least this share and this number of its points have no data or abnormally low traffic.
MIN_DISRUPTED_SHARE = 1 / 3
MIN_DISRUPTED_POINTS = 3


def compute_time_rollup(daily_df: DataFrame) -> DataFrame:
    """Roll up validations to the DAY, MONTH, YEAR and TOTAL levels, for each network and for ALL."""
    per_day_df = aggregate_non_null_keys(
        daily_df,
        ["jour", "mode_reseau"],
        total_validations(),
        F.count_if("is_truncated").alias("n_masked"),
    )
    return (
        per_day_df.select(
            "*", _explode_periods(F.col("jour"), "DAY", "MONTH", "YEAR", "TOTAL")
        )
        .withColumn("mode_reseau", F.explode(F.array("mode_reseau", F.lit("ALL"))))
        .groupBy("level", "period_start", "mode_reseau")
        .agg(
            total_validations("total_validations"),
            F.sum("n_masked").alias("n_masked"),
            F.count_distinct("jour").alias("n_days"),
        )
    )


def compute_fare_mix(daily_df: DataFrame) -> DataFrame:
    """Compute each fare's validations, share and fraction of masked rows, by year and network."""
    fare = F.col("categorie_titre")
    per_fare_df = aggregate_non_null_keys(
        daily_df.withColumn("annee", F.year("jour")),
        ["annee", "mode_reseau"],
        total_validations(),
        (F.count_if("is_truncated") / F.count("*")).alias("masked_row_share"),
        nullable=["categorie_titre"],
    )
    return per_fare_df.select(
        "annee",
        "mode_reseau",
        fare,
        fare.isin(*FARES).eqNullSafe(True).alias("documented"),
        "total_validations",
        share_of_group("total_validations", "annee", "mode_reseau").alias("share"),
        "masked_row_share",
    )


def estimate_hourly_volume(
    totals_df: DataFrame, hourly_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Estimate validations per day, network and hour slot from each point's daily total and mean profile."""
    return (
        with_day_category(totals_df, categories_df)
        .join(compute_mean_slot_percents(hourly_df), [*POINT_KEY, "cat_jour"])
        .groupBy("jour", _network_column(), "tranche_horaire")
        .agg(
            F.sum(F.col("total_validations") * F.col("percent") / 100).alias(
                "estimated_validations"
            ),
            F.count("*").alias("n_points"),
        )
    )


def compute_weighted_profile(
    totals_df: DataFrame, hourly_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Compute each network's hourly profile by day category, weighting every point by its traffic.

    The published mean is unweighted, so a low-traffic stop counts as much there as the busiest station.
    """
    return (
        with_day_category(totals_df, categories_df)
        .groupBy(*POINT_KEY, "cat_jour")
        .agg(F.sum("total_validations").alias("n"))
        .join(compute_mean_slot_percents(hourly_df), [*POINT_KEY, "cat_jour"])
        .groupBy(_network_column(), "cat_jour", "tranche_horaire")
        .agg(
            F.sum(F.col("n") * F.col("percent") / 100).alias("estimated_validations"),
            F.count("*").alias("n_points"),
        )
        .withColumn(
            "share", share_of_group("estimated_validations", "mode_reseau", "cat_jour")
        )
    )


def detect_disruptions(
    totals_df: DataFrame,
    categories_df: DataFrame,
    min_share: float = MIN_DISRUPTED_SHARE,
) -> DataFrame:
    """Find runs of consecutive days on which a network was disrupted, and estimate the validations lost.

    A point is affected if its traffic is abnormally low or missing, since a closed station reports no rows.
    """
    disrupted_days_df = (
        flag_anomalies(fill_date_gaps(totals_df), categories_df)
        .groupBy(_network_column(), "jour")
        .agg(
            F.count("*").alias("n_points"),
            F.count_if(F.col("direction") == "LOW").alias("n_low"),
            F.count_if(F.col("total_validations").isNull()).alias("n_silent"),
            F.sum(
                F.col("median_validations") - F.zeroifnull("total_validations")
            ).alias("lost"),
        )
        .withColumn("n_hit", F.col("n_low") + F.col("n_silent"))
        .where(
            (F.col("n_hit") >= MIN_DISRUPTED_POINTS)
            & (F.col("n_hit") / F.col("n_points") >= min_share)
        )
    )
    island_id = F.unix_date("jour") - F.row_number().over(
        Window.partitionBy("mode_reseau").orderBy("jour")
    )
    return (
        disrupted_days_df.withColumn("run", island_id)
        .groupBy("mode_reseau", "run")
        .agg(
            F.min("jour").alias("first_day"),
            F.max("jour").alias("last_day"),
            F.max("n_hit").alias("n_points_hit"),
            F.max("n_low").alias("n_points_low"),
            F.max("n_silent").alias("n_points_silent"),
            (F.sum("n_hit") / F.sum("n_points")).alias("share_hit"),
            F.sum("lost").alias("lost_validations"),
        )
        .drop("run")
    )


def estimate_active_points(daily_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct stops and lines with data at the MONTH, YEAR and TOTAL levels.

    HyperLogLog sketches are built once per month from the fact table, then merged for the years and the total.
    """
    keyed_df = daily_df.select("mode_reseau", "jour", point_id())
    month = F.when(F.col("point_id").isNotNull(), F.trunc("jour", "month"))
    per_month_df = aggregate_non_null_keys(
        keyed_df.withColumn("month", month),
        ["month", "mode_reseau"],
        F.count("*").alias("n_rows"),
        distinct_sketch(F.col("point_id")).alias("points"),
    )
    return (
        per_month_df.select(
            "*", _explode_periods(F.col("month"), "MONTH", "YEAR", "TOTAL")
        )
        .groupBy("level", "period_start", "mode_reseau")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("points")).alias("n_points"),
        )
    )


def estimate_count_quantiles(daily_df: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the unmasked daily counts, by year, network and fare."""
    approx_quantiles = F.percentile_approx(
        "nb_validations", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return aggregate_non_null_keys(
        daily_df.withColumn("annee", F.year("jour")),
        ["annee", "mode_reseau"],
        F.count("nb_validations").alias("n_rows"),
        *(approx_quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        nullable=["categorie_titre"],
    ).where(F.col("n_rows") > 0)


def _network_column() -> Column:
    return (
        F.when(F.col("point_type") == LINE, SURFACE)
        .otherwise(RAIL)
        .alias("mode_reseau")
    )


def _explode_periods(day: Column, *levels: str) -> Column:
    """Generate one row per ``level``, with the ``period_start`` of the period containing ``day``."""
    period_starts = {
        "DAY": day,
        "MONTH": F.trunc(day, "month"),
        "YEAR": F.trunc(day, "year"),
        "TOTAL": F.lit(None),
    }
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(level).alias("level"),
                    period_starts[level].alias("period_start"),
                )
                for level in levels
            )
        )
    )
