"""Bus and tram traffic by line and operator."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapstar.functions.measures import share_of_group, total, total_validations
from tapstar.layers.register import ACTIVE
from tapstar.operators.grouping import aggregate_non_null_keys
from tapstar.operators.joins import as_of_join
from tapstar.operators.ranking import top_n_per_group
from tapstar.vocabulary import SURFACE

TOP_N_LINES = 5

_LINE_KEY = "id_groupe_lignes"


def aggregate_operator_monthly(
    daily_df: DataFrame, lines_df: DataFrame, operators_df: DataFrame
) -> DataFrame:
    """Compute each operator's monthly validations and share. Lines without an operator are grouped under null."""
    return (
        _sum_by_line(daily_df, "month_start", F.trunc("jour", "month"))
        .join(lines_df.select(_LINE_KEY, "transporteur_id"), _LINE_KEY, "left")
        .groupBy("month_start", "transporteur_id")
        .agg(
            F.count(_LINE_KEY).alias("n_lines"), total_validations("total_validations")
        )
        .withColumn("share", share_of_group("total_validations", "month_start"))
        .join(
            operators_df.select("id", "nom").toDF(
                "transporteur_id", "transporteur_nom"
            ),
            "transporteur_id",
            "left",
        )
        .select(
            "month_start",
            "transporteur_id",
            "transporteur_nom",
            "n_lines",
            "total_validations",
            "share",
        )
    )


def get_top_lines(
    daily_df: DataFrame, lines_df: DataFrame, limit: int = TOP_N_LINES
) -> DataFrame:
    """Return the top administrative lines by validations for each operator and year."""
    yearly_df = (
        _sum_by_line(daily_df, "jour", F.col("jour"))
        .groupBy(_LINE_KEY, F.year("jour").alias("annee"))
        .agg(total_validations("total_validations"), F.count("*").alias("n_days"))
        .join(lines_df.dropna(subset="transporteur_id"), _LINE_KEY)
    )
    top_df = top_n_per_group(
        yearly_df,
        ["annee", "transporteur_id"],
        [F.desc("total_validations"), _LINE_KEY],
        limit,
    )
    return top_df.select(
        "annee",
        "transporteur_id",
        "position",
        _LINE_KEY,
        "nom",
        "mode",
        "total_validations",
        "n_days",
    )


def compare_line_service_and_usage(
    daily_df: DataFrame, commercial_lines_df: DataFrame
) -> DataFrame:
    """Compute commercial line counts, usage and out-of-service validations for each administrative line.

    A day is in service if any commercial line that has started by then ends on or after that day. A running
    maximum of the end date checks this without joining each day to every line in its group.
    """
    keyed_lines_df = commercial_lines_df.withColumnRenamed(
        "groupe_lignes_id", _LINE_KEY
    ).dropna(subset=_LINE_KEY)
    line_counts_df = keyed_lines_df.groupBy(_LINE_KEY).agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("statut") == ACTIVE).alias("n_active_lines"),
    )

    end_day = F.coalesce(F.unix_date("date_fin_activation"), F.lit(2**31 - 1))
    activations_df = keyed_lines_df.groupBy(
        _LINE_KEY, F.col("date_debut_activation").alias("jour")
    ).agg(F.max(end_day).alias("until"))
    service_df = activations_df.withColumn(
        "until", F.max("until").over(Window.partitionBy(_LINE_KEY).orderBy("jour"))
    )
    in_service = (F.unix_date("jour") <= F.col("until")).eqNullSafe(True)
    usage_df = (
        as_of_join(
            _sum_by_line(daily_df, "jour", F.col("jour")),
            service_df,
            [_LINE_KEY],
            "jour",
        )
        .groupBy(_LINE_KEY)
        .agg(
            F.count("*").alias("n_days"),
            total_validations("total_validations"),
            total(F.when(~in_service, F.col("total_validations"))).alias(
                "out_of_service_validations"
            ),
        )
    )
    return line_counts_df.join(usage_df, _LINE_KEY, "left").fillna(0)


def _sum_by_line(
    daily_df: DataFrame, period_name: str, period_expr: Column
) -> DataFrame:
    """Sum surface validations by line and period, skipping null dates. Null line keys form their own group."""
    surface_df = daily_df.where(F.col("mode_reseau") == SURFACE).withColumn(
        period_name, period_expr
    )
    return aggregate_non_null_keys(
        surface_df, [period_name], total_validations(), nullable=[_LINE_KEY]
    )
