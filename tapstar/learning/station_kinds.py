"""Cluster rail stops by workday profile: residential stations peak early, business district stations late."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapstar.session import checkpoint, map_concurrently
from tapstar.vocabulary import RAIL, HOURLY_SLOTS, TERM_WORKDAY

MIN_SLOTS = 12
N_CLUSTERS = 4

# k-means converges to a local optimum, so run it with this many seeds and keep the best model.
_N_INIT = 4
_POINT_KEY = ("id_jointure_type", "id_point")


def build_workday_profiles(hourly_df: DataFrame) -> DataFrame:
    """Build each rail point's term-time workday profile as ``shape``: 24 hourly means normalised to sum to 1."""
    percent = F.col("pourcentage_validations")
    slot_means = (
        hourly_df.where(
            (F.col("mode_reseau") == RAIL) & (F.col("cat_jour") == TERM_WORKDAY)
        )
        .where(
            F.col("tranche_horaire").isin(*HOURLY_SLOTS) & F.col("id_point").isNotNull()
        )
        .groupBy(*_POINT_KEY, "tranche_horaire")
        .agg(F.avg(F.when(percent.between(0, 100), percent)).alias("mean"))
        .dropna(subset="mean")
    )
    profiles = slot_means.groupBy(*_POINT_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("tranche_horaire", "mean"))).alias(
            "means"
        ),
        F.sum("mean").alias("total"),
    )
    shares = F.transform(
        F.lit(list(HOURLY_SLOTS)),
        lambda slot: F.coalesce(F.col("means")[slot], F.lit(0.0)) / F.col("total"),
    )
    return profiles.where((F.size("means") >= MIN_SLOTS) & (F.col("total") > 0)).select(
        *_POINT_KEY, shares.alias("shape")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = N_CLUSTERS
) -> tuple[DataFrame, DataFrame]:
    """Return each point's ``cluster`` and ``distance`` to its centroid, and each cluster's mean profile."""
    features_df = checkpoint(
        profiles.withColumn("features", array_to_vector(F.col("shape")))
    )
    # k-means fails if k exceeds the number of distinct profiles or is less than two.
    n_clusters = features_df.select("shape").distinct().limit(n_clusters).count()
    if n_clusters < 2:
        clustered_df = features_df.withColumn("cluster", F.lit(0))
    else:
        clustered_df = _fit_best_model(features_df, n_clusters).transform(features_df)

    centroid = F.array(
        *(F.avg(F.col("shape")[hour]) for hour in range(len(HOURLY_SLOTS)))
    )
    centroids = checkpoint(
        clustered_df.groupBy("cluster").agg(
            centroid.alias("mean"), F.count("*").alias("n_points")
        )
    )
    squared_diffs = F.zip_with("shape", "mean", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    centroid_map = centroids.agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", "mean")))
    ).scalar()
    with_centroid = clustered_df.withColumn(
        "mean", F.element_at(centroid_map, F.col("cluster"))
    )
    members = with_centroid.select(*_POINT_KEY, "cluster", distance.alias("distance"))

    slot_shares = F.explode(F.map_from_arrays(F.lit(list(HOURLY_SLOTS)), "mean")).alias(
        "tranche_horaire", "share"
    )
    return members, centroids.select("cluster", "n_points", slot_shares)


def _fit_best_model(features_df: DataFrame, n_clusters: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # Use one initialisation step per cluster so that a rare profile is found alongside a dominant one.
        kmeans = KMeans(
            k=n_clusters,
            seed=seed,
            initSteps=n_clusters,
            maxIter=100,
            tol=1e-5,
            predictionCol="cluster",
        )
        return kmeans.fit(features_df)

    def sort_key(model: KMeansModel) -> tuple[int, float]:
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    return min(
        map_concurrently(features_df.sparkSession, fit, range(_N_INIT)), key=sort_key
    )
