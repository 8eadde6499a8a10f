"""Infer day categories from traffic, per half-year, when no holiday calendar is available.

Network totals are unreliable because the set of reporting stops and lines changes daily. Instead, median
polish decomposes the log of each point's daily total into a point level and a day effect. A day with
roughly Sunday-level traffic is classified as a holiday, and a run of moderately quieter workdays as a
school vacation. A general strike looks like a holiday and is classified as one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapstar.functions.dates import SATURDAY, SUNDAY, half_year, is_weekend
from tapstar.functions.measures import binned_median
from tapstar.indicators.points import POINT_KEY
from tapstar.layers.dimensions import day_category

_N_ITERATIONS = 4
# Minimum number of reported days for a point to contribute to a half-year's day effects.
_MIN_DAYS = 5
# Quantile used as the baseline for a day type; most days are in term time, so it represents normal traffic.
_NORMAL_TRAFFIC_THRESHOLD = 0.7
# A holiday's drop must exceed this fraction of the gap between its weekday baseline and Sunday traffic.
_WORKDAY_HOLIDAY_THRESHOLD = 0.65
_SATURDAY_HOLIDAY_THRESHOLD = 0.75
# Vacation detection: days on each side of the rolling window, and the minimum drop from term-time traffic.
_VACATION_RUN_DAYS = 4
_MIN_VACATION_DROP = 0.05
# Minimum drop from the weekday baseline for a holiday, regardless of Sunday traffic.
_MIN_HOLIDAY_DROP = 0.2


def infer_categories(daily_totals: DataFrame) -> DataFrame:
    """Return one row per reported day, with its ``traffic_index`` (1 is a term-time workday) and ``cat_jour``.

    A day on which no regularly reporting point has data gets a null index, and is categorised from its
    weekday and the surrounding days.
    """
    half_year_window = Window.partitionBy("half_year")
    weekday = F.dayofweek("jour")
    log_index = F.col("index")
    is_workday = ~is_weekend("jour")
    is_saturday = weekday == SATURDAY

    def quantile(value: Column, condition: Column, fraction: float) -> Column:
        return F.percentile(F.when(condition, value), fraction).over(half_year_window)

    baseline = F.when(
        is_saturday, quantile(log_index, is_saturday, _NORMAL_TRAFFIC_THRESHOLD)
    ).otherwise(0.0)
    sunday_gap = baseline - quantile(log_index, weekday == SUNDAY, 0.5)
    holiday_drop = sunday_gap * F.when(
        is_saturday, _SATURDAY_HOLIDAY_THRESHOLD
    ).otherwise(_WORKDAY_HOLIDAY_THRESHOLD)
    is_holiday = (weekday != SUNDAY) & (
        baseline - log_index > F.greatest(holiday_drop, F.lit(_MIN_HOLIDAY_DROP))
    )

    def rolling_median(start: int, end: int) -> Column:
        window = half_year_window.orderBy(F.unix_date("jour")).rangeBetween(start, end)
        return _array_median(
            F.collect_list(F.when(is_workday & ~F.col("is_holiday"), log_index)).over(
                window
            )
        )

    # Vacations run from a Saturday to a Sunday, so weekends take the lower level of the two adjacent weeks.
    weekend_level = F.least(rolling_median(-6, 0), rolling_median(0, 6))
    rolling_level = F.when(
        is_workday, rolling_median(-_VACATION_RUN_DAYS, _VACATION_RUN_DAYS)
    ).otherwise(weekend_level)
    level = F.col("spell")
    vacation_threshold = (
        quantile(level, is_workday, 0.1)
        + quantile(level, is_workday, _NORMAL_TRAFFIC_THRESHOLD)
    ) / 2
    is_vacation = level < F.least(vacation_threshold, F.lit(-_MIN_VACATION_DROP))

    return (
        estimate_day_effects(daily_totals)
        .withColumn(
            "index",
            F.col("effect")
            - quantile(F.col("effect"), is_workday, _NORMAL_TRAFFIC_THRESHOLD),
        )
        .withColumn("is_holiday", is_holiday.eqNullSafe(True))
        .withColumn("spell", rolling_level)
        .withColumn("is_vacation", is_vacation.eqNullSafe(True))
        .select(
            "jour",
            "half_year",
            "n_points",
            F.exp(log_index).alias("traffic_index"),
            "is_holiday",
            "is_vacation",
            day_category(
                F.col("jour"), F.col("is_holiday"), F.col("is_vacation")
            ).alias("cat_jour"),
        )
    )


def estimate_day_effects(daily_totals: DataFrame) -> DataFrame:
    """Estimate each day's ``effect`` on log traffic, with the number of contributing points in ``n_points``.

    The daily totals are shuffled once, and every iteration reuses that shuffle output. Only the effects,
    one small row per calendar day, are broadcast between iterations.
    """
    series_key = (*POINT_KEY, "half_year")
    series_window = Window.partitionBy(*series_key)
    days = daily_totals.select(
        *POINT_KEY,
        "jour",
        half_year("jour").alias("half_year"),
        F.log("total_validations").alias("y")
    )
    days = days.repartition(*series_key)

    def update_effects(df: DataFrame, deseasonalised: Column) -> DataFrame:
        level = F.when(
            F.count("y").over(series_window) >= _MIN_DAYS,
            F.median(deseasonalised).over(series_window),
        )
        return (
            df.withColumn("residual", F.col("y") - level)
            .groupBy("jour", "half_year")
            .agg(
                binned_median(F.col("residual")).alias("effect"),
                F.count("residual").alias("n_points"),
            )
        )

    effects = update_effects(days, F.when(~is_weekend("jour"), F.col("y")))
    for _ in range(_N_ITERATIONS - 1):
        with_effect = days.join(
            F.broadcast(effects.select("jour", "effect")), "jour", "left"
        )
        effects = update_effects(with_effect, F.col("y") - F.col("effect"))
    return effects


def _array_median(values: Column) -> Column:
    """Return the median of a small array, or null if it is empty."""
    ordered = F.sort_array(values)
    last_idx = F.size(values) - 1
    return (
        F.get(ordered, F.floor(last_idx / 2).cast("int"))
        + F.get(ordered, F.ceil(last_idx / 2).cast("int"))
    ) / 2
