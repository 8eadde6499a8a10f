"""Daily ridership forecasts for every surface line.

Log validations are modelled as a line level plus a day category effect plus a yearly trend. The effects
and trend are pooled across all lines, so a line with little history falls back on them; its own
category effects gain weight as observations accumulate. Every estimate is a median, which makes the
model robust to strikes, events and duplicate file loads.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapstar.functions.dates import quarter
from tapstar.functions.measures import binned_median
from tapstar.layers.dimensions import with_day_category
from tapstar.session import checkpoint
from tapstar.vocabulary import FIRST_DAY, LINE, TERM_WORKDAY

MIN_TRAINING_DAYS = 28
# Number of days in a category at which the line-specific and global effects have equal weight.
_SHRINKAGE_DAYS = 20
_LINE_KEY = "id_groupe_lignes"


@dataclass(frozen=True)
class LineForecast:
    """A fitted model: global category ``effects``, global yearly ``growth``, and one row of parameters per line."""

    effects: dict[str, float]
    growth: float
    lines: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "LineForecast":
        """Fit on rows with the line key, ``jour``, ``cat_jour`` and ``actual``. The input is scanned three times."""
        log_traffic = F.log1p(F.greatest("actual", F.lit(0)))
        effects = _estimate_category_effects(train_df, log_traffic)
        growth = _estimate_yearly_growth(
            train_df, log_traffic - _global_effect(effects, 0.0)
        )

        n_days = F.count("*")
        line_effect = (
            F.median(F.col("residual") - F.col("level"))
            * n_days
            / (n_days + _SHRINKAGE_DAYS)
        )
        line_params = (
            train_df.withColumn(
                "residual", log_traffic - _global_effect(effects, growth)
            )
            .withColumn(
                "level", F.median("residual").over(Window.partitionBy(_LINE_KEY))
            )
            .groupBy(_LINE_KEY, "level", "cat_jour")
            .agg(
                n_days.alias("n_days"),
                F.sum("actual").alias("total"),
                line_effect.alias("pattern"),
            )
            .groupBy(_LINE_KEY, "level")
            .agg(
                F.sum("n_days").alias("n_days"),
                (F.sum("total") / F.sum("n_days")).alias("baseline"),
                F.map_from_entries(
                    F.collect_list(F.struct("cat_jour", "pattern"))
                ).alias("pattern"),
            )
        )
        return cls(
            effects, growth, line_params.where(F.col("n_days") >= MIN_TRAINING_DAYS)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``baseline`` (the line's training mean), dropping lines with too little history."""
        line_effect = F.coalesce(F.col("pattern")[F.col("cat_jour")], F.lit(0.0))
        log_traffic = (
            F.col("level") + line_effect + _global_effect(self.effects, self.growth)
        )
        predicted = F.greatest(F.expm1(log_traffic), F.lit(0.0))
        return df.join(self.lines, _LINE_KEY).select(
            *df.columns, "baseline", predicted.alias("predicted")
        )


def backtest(
    daily_totals: DataFrame, categories: DataFrame, test_from: date
) -> DataFrame:
    """Train on the days before ``test_from`` and predict each line's reported days from that date onwards."""
    line_days = daily_totals.where(F.col("point_type") == LINE).select(
        F.col("point_id").alias(_LINE_KEY),
        "jour",
        F.col("total_validations").alias("actual"),
    )
    features_df = checkpoint(with_day_category(line_days, categories))
    model = LineForecast.fit(features_df.where(F.col("jour") < test_from))
    predictions = model.predict(features_df.where(F.col("jour") >= test_from))
    return predictions.select(_LINE_KEY, "jour", "actual", "baseline", "predicted")


def compute_error_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the model and the baseline, and their ratio."""
    model_mae, baseline_mae = (
        F.avg(F.abs(F.col(name) - F.col("actual")))
        for name in ("predicted", "baseline")
    )
    return predictions.agg(
        F.count("*").alias("n_days"),
        model_mae.alias("model_error"),
        baseline_mae.alias("baseline_error"),
        F.try_divide(model_mae, baseline_mae).alias("error_ratio"),
    )


def _global_effect(effects: dict[str, float], growth: float) -> Column:
    effect = F.lit(0.0)
    for category, value in effects.items():
        effect = F.when(F.col("cat_jour") == category, value).otherwise(effect)
    return effect + growth * (F.year("jour") - FIRST_DAY.year)


def _estimate_category_effects(
    train_df: DataFrame, log_traffic: Column
) -> dict[str, float]:
    """Estimate each day category's effect relative to term-time workdays of the same line and quarter."""
    workday_median = F.max(F.when(F.col("cat_jour") == TERM_WORKDAY, F.col("typical")))
    contrasts = (
        train_df.groupBy(_LINE_KEY, quarter("jour").alias("quarter"), "cat_jour")
        .agg(F.median(log_traffic).alias("typical"))
        .withColumn(
            "contrast",
            F.col("typical")
            - workday_median.over(Window.partitionBy(_LINE_KEY, "quarter")),
        )
    )
    return dict(
        contrasts.groupBy("cat_jour")
        .agg(binned_median(F.col("contrast")))
        .dropna()
        .collect()
    )


def _estimate_yearly_growth(train_df: DataFrame, adjusted_traffic: Column) -> float:
    """Estimate the median change per year between each line's consecutive reported years."""
    window = Window.partitionBy(_LINE_KEY).orderBy("year")
    slope = (F.col("typical") - F.lag("typical").over(window)) / (
        F.col("year") - F.lag("year").over(window)
    )
    yearly_df = train_df.groupBy(_LINE_KEY, F.year("jour").alias("year")).agg(
        F.median(adjusted_traffic).alias("typical")
    )
    return (
        yearly_df.select(slope.alias("slope"))
        .agg(binned_median(F.col("slope")))
        .first()[0]
        or 0.0
    )
