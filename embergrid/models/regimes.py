"""Cluster regions into fire regimes by their seasonal fire activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, element_at, expr, lit

from embergrid.functions.times import MONTHS, count_by_month
from embergrid.plans.observations import assign_grid_cells
from embergrid.schemas import CELL_KEYS
from embergrid.sources.workspace import materialize

N_REGIMES = 6

_MAX_INIT_ATTEMPTS = 10


def build_seasonal_profiles(
    fires: DataFrame, cells_per_degree: int = 1, min_fires: int = 10
) -> DataFrame:
    """Return `peak_month` and `profile` (fraction of fires per calendar month) for cells with at least `min_fires`."""
    return (
        assign_grid_cells(fires, cells_per_degree)
        .groupBy(*CELL_KEYS)
        .agg(count("*").alias("n_fires"), count_by_month().alias("counts"))
        .filter(col("n_fires") >= min_fires)
        .selectExpr(
            *CELL_KEYS,
            "n_fires",
            "int(array_position(counts, array_max(counts))) AS peak_month",
            "transform(counts, n -> n / n_fires) AS profile",
        )
    )


def assign_regimes(profiles: DataFrame, n_regimes: int = N_REGIMES) -> DataFrame:
    """Add `regime` by running k-means on the profiles. Cells are weighted equally, regardless of fire count.

    A poor initialisation can leave a cluster empty, in which case the fit is retried with a new seed. If every
    attempt fails, raise an error rather than return fewer regimes than the distinct profiles allow.
    """
    points = materialize(profiles.sortWithinPartitions(*CELL_KEYS)).withColumn(
        "features", array_to_vector("profile")
    )
    k = len(points.select("profile").distinct().take(n_regimes))
    if k < 2:
        return points.drop("features").withColumn("regime", lit(0))
    for seed in range(_MAX_INIT_ATTEMPTS):
        model = KMeans(
            k=k, seed=seed, maxIter=100, tol=1e-3, predictionCol="regime"
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(points).drop("features")
    raise RuntimeError(
        f"{_MAX_INIT_ATTEMPTS} starts all left one of the {k} regimes without cells; ask for fewer regimes"
    )


def mean_profiles(clustered: DataFrame) -> DataFrame:
    """Return the size (`n_cells`) and centroid (`mean_profile`) of each regime."""
    monthly_means = array(*(avg(element_at("profile", month)) for month in MONTHS))
    return clustered.groupBy("regime").agg(
        count("*").alias("n_cells"), monthly_means.alias("mean_profile")
    )


def with_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Replace each cell's profile with its Euclidean `distance` to the regime centroid."""
    squared_diffs_sql = (
        "zip_with(profile, mean_profile, (own, mean) -> (own - mean) * (own - mean))"
    )
    distance = expr(
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance"
    )
    return (
        clustered.join(centroids, "regime")
        .select(*clustered.columns, distance)
        .drop("profile")
    )
