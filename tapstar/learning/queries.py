"""Entry points for the ML jobs. Each reads a warehouse or a folder of raw tables at ``location``.

Secondary outputs are written to tables under ``output``, by default a new location in the session's shared folder.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapstar.indicators.points import compute_daily_totals
from tapstar.layers.model import open_model
from tapstar.learning import day_categories, forecast, station_kinds
from tapstar.session import checkpoint
from tapstar.sources.warehouse import GOLD, Warehouse
from tapstar.vocabulary import SURFACE

TEST_FROM = date(2025, 1, 1)
PROFILES_TABLE = "profil_type_arret"
ERRORS_TABLE = "erreurs_prevision"

log = logging.getLogger(__name__)


def profile_clusters(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Group rail stops into four clusters by workday profile, and write each cluster's mean profile."""
    members, centroids = station_kinds.cluster_profiles(
        station_kinds.build_workday_profiles(open_model(spark, location).hourly())
    )
    Warehouse(spark, output).replace(GOLD, PROFILES_TABLE, centroids)
    return members


def line_ridership_forecast(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Backtest the daily forecast for each surface line from ``test_from`` onwards, and write the error metrics."""
    model = open_model(spark, location)
    warehouse = Warehouse(spark, output)
    daily_totals = compute_daily_totals(
        model.daily().where(F.col("mode_reseau") == SURFACE)
    )
    predictions = checkpoint(
        forecast.backtest(daily_totals, model.day_categories(), test_from)
    )
    warehouse.replace(GOLD, ERRORS_TABLE, forecast.compute_error_metrics(predictions))
    log.info("Forecast errors: %s", warehouse.read(GOLD, ERRORS_TABLE).first().asDict())
    return predictions


def infer_day_categories(spark: SparkSession, location: str) -> DataFrame:
    """Infer each reported day's category from its half-year's traffic, without a holiday calendar."""
    return day_categories.infer_categories(
        compute_daily_totals(open_model(spark, location).daily())
    )
