"""Time series per point, where a point is a rail key with its type, or an administrative line.

Most build on :func:`compute_daily_totals`, which has one row per point and day. Window partitions and
median groups are therefore bounded by the number of calendar days, however many raw rows a point has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapstar.functions.measures import point_id, point_type, total_validations
from tapstar.layers.dimensions import with_day_category
from tapstar.operators.grouping import aggregate_non_null_keys
from tapstar.vocabulary import MAX_MASKED_COUNT, UNKNOWN_SLOT

POINT_KEY = ("point_type", "point_id")

# 52 weeks, so that year-over-year comparisons use the same weekday.
YOY_OFFSET_DAYS = 364
# A day is anomalous if it is above or below the median by more than this factor, given enough comparable days.
ANOMALY_FACTOR = 3
MIN_COMPARABLE_DAYS = 8
# Longer reporting gaps are treated as missing source data rather than closures.
MAX_GAP_DAYS = 7

_TIE_TOLERANCE = 1e-9
_COMPARISON_KEY = (*POINT_KEY, "annee", "cat_jour")


def compute_daily_totals(daily: DataFrame) -> DataFrame:
    """Sum validations by point and day across all fares, with an upper bound that allows for masked counts."""
    totals = aggregate_non_null_keys(
        daily.select("*", point_type(), point_id()),
        [*POINT_KEY, "jour"],
        total_validations(),
        F.count_if("is_truncated").alias("n_masked"),
    )
    return totals.withColumn(
        "upper_bound", F.col("total_validations") + MAX_MASKED_COUNT * F.col("n_masked")
    )


def compute_rolling_week(totals: DataFrame) -> DataFrame:
    """Compute rolling 7-calendar-day and year-to-date metrics per reported day. Missing days are not treated as zero."""
    day_number = F.unix_date("jour")
    week_window = Window.partitionBy(*POINT_KEY).orderBy(day_number).rangeBetween(-6, 0)
    ytd_window = (
        Window.partitionBy(*POINT_KEY, F.year("jour"))
        .orderBy("jour")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weekly = totals.withColumns(
        {
            "days_in_week": F.count("*").over(week_window),
            "week_validations": F.sum("total_validations").over(week_window),
        }
    )
    return weekly.select(
        *POINT_KEY,
        "jour",
        "days_in_week",
        "week_validations",
        (F.col("week_validations") / F.col("days_in_week")).alias("week_mean"),
        F.sum("total_validations").over(ytd_window).alias("year_to_date"),
    )


def compute_yoy_growth(totals: DataFrame) -> DataFrame:
    """Compute year-over-year growth per point, using only days that were also reported 52 weeks earlier."""
    yoy_window = Window.partitionBy(
        *POINT_KEY, F.pmod(F.unix_date("jour"), YOY_OFFSET_DAYS)
    ).orderBy("jour")
    has_prior_year = (
        F.datediff("jour", F.lag("jour").over(yoy_window)) == YOY_OFFSET_DAYS
    )
    current = F.sum("total_validations")
    previous = F.sum("previous")
    return (
        totals.withColumn(
            "previous",
            F.when(has_prior_year, F.lag("total_validations").over(yoy_window)),
        )
        .dropna(subset="previous")
        .groupBy(*POINT_KEY, F.year("jour").alias("annee"))
        .agg(
            F.count("*").alias("n_days"),
            current.alias("total_validations"),
            previous.alias("previous_validations"),
            F.when(previous > 0, current / previous - 1).alias("growth"),
        )
    )


def compute_daily_baselines(totals: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the mean and exact median of reported daily totals by point, year and day category."""
    return (
        _with_comparison_key(totals, categories)
        .groupBy(*_COMPARISON_KEY)
        .agg(
            F.count("*").alias("n_days"),
            F.avg("total_validations").alias("mean_validations"),
            F.median("total_validations").alias("median_validations"),
        )
    )


def fill_date_gaps(totals: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Add a row with a null total for each missing day in a point's gaps of at most ``max_gap_days`` days."""
    gap = (
        F.datediff(
            F.lead("jour").over(Window.partitionBy(*POINT_KEY).orderBy("jour")), "jour"
        )
        - 1
    )
    day_offset = F.explode(
        F.sequence(
            F.lit(0), F.when(F.col("gap") <= max_gap_days, F.col("gap")).otherwise(0)
        )
    )
    return (
        totals.withColumn("gap", gap)
        .withColumn("after", day_offset)
        .select(
            *POINT_KEY,
            F.date_add("jour", "after").alias("jour"),
            F.when(F.col("after") == 0, F.col("total_validations")).alias(
                "total_validations"
            ),
        )
    )


def flag_anomalies(totals: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the days with enough comparable days, adding their baseline median and, for anomalies, a ``direction``."""
    baseline_window = Window.partitionBy(*_COMPARISON_KEY)
    traffic = F.col("total_validations")
    median = F.col("median_validations")
    direction = F.when(traffic > median * ANOMALY_FACTOR, "HIGH").when(
        traffic < median / ANOMALY_FACTOR, "LOW"
    )
    return (
        _with_comparison_key(totals, categories)
        .withColumns(
            {
                "n_days": F.count(traffic).over(baseline_window),
                "median_validations": F.median(traffic).over(baseline_window),
            }
        )
        .where((F.col("n_days") >= MIN_COMPARABLE_DAYS) & (median > 0))
        .select(
            *POINT_KEY,
            "jour",
            "cat_jour",
            traffic,
            median,
            direction.alias("direction"),
        )
    )


def detect_anomalies(totals: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the days on which a point's traffic was far above (HIGH) or below (LOW) its baseline median."""
    return flag_anomalies(totals, categories).dropna(subset="direction")


def compute_mean_slot_percents(hourly: DataFrame) -> DataFrame:
    """Compute the mean ``percent`` by point, day category and hour slot across all periods."""
    means = aggregate_non_null_keys(
        hourly.select("*", point_type(), point_id()),
        [*POINT_KEY, "cat_jour", "tranche_horaire"],
        F.avg("pourcentage_validations").alias("percent"),
    )
    return means.where(F.col("percent").isNotNull())


def get_peak_slots(hourly: DataFrame) -> DataFrame:
    """Return the peak hour slot for each point and day category, breaking ties by the smallest slot name."""
    profile_key = (*POINT_KEY, "cat_jour")
    is_peak = F.col("percent") >= F.col("peak") - _TIE_TOLERANCE
    return (
        compute_mean_slot_percents(hourly)
        .where(F.col("tranche_horaire") != UNKNOWN_SLOT)
        .withColumn("peak", F.max("percent").over(Window.partitionBy(*profile_key)))
        .groupBy(*profile_key)
        .agg(
            F.min(F.when(is_peak, F.col("tranche_horaire"))).alias("peak_slot"),
            F.max("percent").alias("peak_percent"),
            F.count("*").alias("n_slots"),
        )
    )


def _with_comparison_key(totals: DataFrame, categories: DataFrame) -> DataFrame:
    return with_day_category(totals, categories).withColumn("annee", F.year("jour"))
