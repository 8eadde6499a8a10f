"""Tests for the ridership models, evaluated against simple baselines and held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapstar.indicators.queries import kpi_daily_totals
from tapstar.layers.dimensions import day_category
from tapstar.layers.queries import calendar_day_category
from tapstar.learning import day_categories, forecast, queries, station_kinds
from tapstar.sources.warehouse import GOLD
from tapstar.vocabulary import HOURLY_SLOTS
from tests.support import assert_same_rows, data_folder, query_definitions, table

POINT_KEY_COLUMNS = ["id_jointure_type", "id_point"]


@pytest.mark.parametrize("tables", ["sf0.01", "dirty"])
def test_stops_are_assigned_to_nearest_stored_centroid(
    spark, warehouse, dirty_tables, tables
):
    input_dir = dirty_tables if tables == "dirty" else data_folder(tables)
    hourly = query_definitions("FROM fact_hourly WHERE cat_jour = 'JOHV'", input_dir)
    hourly = hourly[
        hourly.tranche_horaire.isin(HOURLY_SLOTS)
        & hourly.pourcentage_validations.between(0, 100)
    ]
    profiles = hourly.pivot_table(
        "pourcentage_validations", POINT_KEY_COLUMNS, "tranche_horaire"
    ).reindex(columns=HOURLY_SLOTS)
    profiles = profiles[
        (profiles.count(axis=1) >= 12) & (profiles.sum(axis=1) > 0)
    ].fillna(0)
    profiles = profiles.div(profiles.sum(axis=1), axis=0)

    actual = (
        queries.profile_clusters(spark, input_dir, warehouse.root)
        .toPandas()
        .set_index(POINT_KEY_COLUMNS)
        .sort_index()
    )
    assert list(actual.index) == list(profiles.index) and set(actual.cluster) == {
        0,
        1,
        2,
        3,
    }
    centroids = profiles.groupby(actual.cluster).mean().values
    distances = np.linalg.norm(profiles.values[:, None] - centroids, axis=2)
    assert np.allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster]
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.98
    assert (actual.distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).values.sum() / 2

    stored_centroids = warehouse.read(GOLD, queries.PROFILES_TABLE).toPandas()
    assert np.allclose(
        stored_centroids.pivot_table("share", "cluster", "tranche_horaire")[
            list(HOURLY_SLOTS)
        ],
        centroids,
    )


@pytest.mark.parametrize(
    "peaks, n_kinds", [([8] * 500 + [12, 17, 22], 4), ([8, 8, 17], 2), ([8], 1)]
)
def test_each_distinct_profile_gets_its_own_cluster_up_to_k(spark, peaks, n_kinds):
    rows = [
        ("ARRET", str(stop_id), [float(hour == peak) for hour in range(24)])
        for stop_id, peak in enumerate(peaks)
    ]
    profiles_df = table(
        spark, "id_jointure_type string, id_point string, shape array<double>", rows
    )
    assignments_df, _ = station_kinds.cluster_profiles(profiles_df)
    assert assignments_df.agg(
        F.count_distinct("cluster"), F.max("distance")
    ).first() == (n_kinds, 0)


def test_forecast_beats_line_mean_baseline_on_holdout_year(spark, warehouse):
    input_dir = data_folder("sf0.01")
    forecast_df = queries.line_ridership_forecast(spark, input_dir, warehouse.root)
    expected = query_definitions(
        """SELECT point_id, jour, total_validations, avg(total_validations) FILTER (year(jour) < 2025) OVER line
           FROM kpi_daily_totals JOIN calendar_day_category USING (jour)
           WHERE point_type = 'LIGNE'
           WINDOW line AS (PARTITION BY point_id)
           QUALIFY year(jour) >= 2025 AND count(*) FILTER (year(jour) < 2025) OVER line >= 28""",
        input_dir,
    )
    assert_same_rows(forecast_df.drop("predicted"), expected.values)

    results = forecast_df.toPandas()
    error_ratio = (results.predicted - results.actual).abs().sum() / (
        results.baseline - results.actual
    ).abs().sum()
    assert (
        np.isfinite(results.predicted).all()
        and results.predicted.min() >= 0
        and error_ratio <= 0.9
    )
    assert warehouse.read(
        GOLD, queries.ERRORS_TABLE
    ).first().error_ratio == pytest.approx(error_ratio)


def test_forecast_has_no_leakage_from_test_period(spark, dirty_tables):
    totals_df = kpi_daily_totals(spark, dirty_tables)
    categories_df = calendar_day_category(spark, dirty_tables)
    is_test_day = F.col("jour") >= queries.TEST_FROM
    perturbed_df = totals_df.withColumn(
        "total_validations",
        F.when(is_test_day, -5).otherwise(F.col("total_validations")),
    )
    before_df, after_df = (
        forecast.backtest(df, categories_df, queries.TEST_FROM)
        for df in (totals_df, perturbed_df)
    )
    assert not before_df.isEmpty()
    assert_same_rows(after_df.drop("actual"), before_df.drop("actual"))


def test_inferred_day_categories_match_holdout_calendar(spark):
    input_dir = data_folder("sf0.1")
    labels_df = calendar_day_category(spark, input_dir).select(
        "jour", F.col("cat_jour").alias("listed")
    )
    prediction_cols = [
        F.col("cat_jour"),
        day_category(F.col("jour"), F.lit(False), F.lit(False)),
    ]
    days_df = queries.infer_day_categories(spark, input_dir).join(labels_df, "jour")
    accuracy, baseline_accuracy = days_df.agg(
        *(F.avg((col == F.col("listed")).cast("int")) for col in prediction_cols)
    ).first()
    assert accuracy >= 0.9 > baseline_accuracy


def test_detects_holiday_and_vacation_despite_large_line_with_partial_coverage(spark):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(182)]
    holiday, vacation = date(2024, 5, 8), days[40:56]

    def get_base_ridership(day):
        if day == holiday or day.weekday() == 6:
            return 30
        return (60 if day.weekday() == 5 else 100) - 20 * (day in vacation)

    days_by_scale = {1: days, 3: days, 5: days, 900: days[100:130], 0: days[:9]}
    rows = [
        ("LIGNE", str(scale), day, scale * get_base_ridership(day))
        for scale in days_by_scale
        for day in days_by_scale[scale]
    ]
    totals_df = table(
        spark,
        "point_type string, point_id string, jour date, total_validations bigint",
        rows,
    )
    inferred_rows = day_categories.infer_categories(totals_df).collect()
    assert len(inferred_rows) == len(days) and [
        row.jour for row in inferred_rows if row.is_holiday
    ] == [holiday]
    inferred_vacation_days = sorted(
        row.jour for row in inferred_rows if row.cat_jour in ("JOVS", "SAVS")
    )
    assert inferred_vacation_days == [day for day in vacation if day.weekday() != 6]
