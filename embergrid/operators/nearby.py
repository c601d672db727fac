"""Spatiotemporal proximity searches that summarise the target points near each probe point."""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from embergrid.functions.geo import (
    great_circle_km,
    grid_cell,
    squared_chord,
    km_to_squared_chord,
    unit_vector,
)
from embergrid.functions.numbers import ceil_div
from embergrid.operators import kd_tree
from embergrid.operators.joins import (
    estimate_frequent_keys,
    lookup_join,
    disable_broadcast,
)
from embergrid.operators.tiles import (
    TILE_KEYS,
    assign_tile,
    explode_tiles_within_radius,
)
from embergrid.schemas import CELL_KEYS, DOUBLE, LONG, build_schema
from embergrid.session import get_shuffle_partitions
from embergrid.sources.workspace import materialize

# Pickle the helper module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(kd_tree)

POINT_COLUMNS = ("second", "latitude", "longitude")
DENSE_BUCKET_POINTS = 500
POINTS_PER_TASK = 100_000

_BUCKET_KEYS = (*TILE_KEYS, "period")

# Bucket width as a multiple of the search range. Larger buckets replicate fewer rows but need more comparisons.
_BUCKET_WIDTH = 8

# Effectively unbounded, since a squared chord on the unit sphere is at most 4.
_UNBOUNDED_CHORD = 16.0


def summarise_nearby(
    probes: DataFrame,
    targets: DataFrame,
    radius_km: float,
    max_gap_s: int,
    crowded_bucket_points: int = DENSE_BUCKET_POINTS,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Compute `n_matches`, `nearest_km` and `least_gap` (seconds) per distinct probe over distinct targets in range.

    Both inputs must have the columns in `POINT_COLUMNS`. Points are compared only within a (tile, period)
    bucket. Sparse buckets are searched with a join and dense buckets with a k-d tree.
    """
    tile_km = _BUCKET_WIDTH * radius_km
    period_s = _BUCKET_WIDTH * max(max_gap_s, 1)
    max_chord = km_to_squared_chord(radius_km)

    def assign_bucket(points: DataFrame) -> DataFrame:
        return assign_tile(points, tile_km).withColumn(
            "period", floor(col("second") / period_s)
        )

    def explode_buckets_in_range(points: DataFrame) -> DataFrame:
        periods = sequence(
            *(
                floor((col("second") + shift) / period_s)
                for shift in (-max_gap_s, max_gap_s)
            )
        )
        return explode_tiles_within_radius(points, radius_km, tile_km).withColumn(
            "period", explode(periods)
        )

    all_points = assign_bucket(probes).unionByName(explode_buckets_in_range(targets))
    dense_buckets = materialize(
        estimate_frequent_keys(all_points, _BUCKET_KEYS, crowded_bucket_points)
    )
    sides = assign_bucket(probes.distinct()), explode_buckets_in_range(
        targets.distinct()
    )
    if dense_buckets.isEmpty():
        results = _search_by_join(*sides, max_chord, max_gap_s)
    else:
        sparse = (
            lookup_join(side, dense_buckets, _BUCKET_KEYS, "left_anti")
            for side in sides
        )
        dense = (
            materialize(lookup_join(side, dense_buckets, _BUCKET_KEYS, "left_semi"))
            for side in sides
        )
        by_probe = _search_by_kd_tree(
            *dense, _BUCKET_KEYS, max_chord, max_gap_s, points_per_task
        ).groupBy(*POINT_COLUMNS)
        min_aggs = (F.min(name).alias(name) for name in ("least_chord", "least_gap"))
        dense_results = by_probe.agg(F.sum("n_matches").alias("n_matches"), *min_aggs)
        results = _search_by_join(*sparse, max_chord, max_gap_s).unionByName(
            dense_results
        )
    return results.select(
        *POINT_COLUMNS,
        "n_matches",
        great_circle_km(col("least_chord")).alias("nearest_km"),
        "least_gap",
    )


def find_nearest_in_group(
    probes: DataFrame,
    targets: DataFrame,
    key: str,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Compute `nearest_km` from each distinct probe to the targets with the same `key`, with no distance limit.

    Probes whose key has no targets are dropped. Both inputs need `key`, latitude and longitude, and are scanned
    twice. Each key's targets are first aggregated to one bounding box per one-degree cell, so the grid size bounds
    the box count. Each probe then searches only the cells whose box may contain its nearest target.
    """
    location_keys = [key, "latitude", "longitude"]
    bucket_keys = [key, *CELL_KEYS]
    targets = targets.select(*location_keys, lit(0).alias("second")).withColumns(
        grid_cell(1)
    )
    point = unit_vector()
    low, high = (
        struct(*(agg_fn(point[axis]).alias(axis) for axis in "xyz"))
        for agg_fn in (F.min, F.max)
    )
    boxes = materialize(
        targets.groupBy(*bucket_keys).agg(
            low.alias("low"), high.alias("high"), count("*").alias("count")
        )
    )
    probes = probes.select(*location_keys).distinct()
    shard_counts = materialize(
        probes.groupBy(key).agg(ceil_div(count("*"), points_per_task).alias("shares"))
    )
    sharded_probes = lookup_join(probes, shard_counts, [key]).withColumn(
        "share", pmod(xxhash64(*location_keys), col("shares"))
    )
    replicated_boxes = lookup_join(boxes, shard_counts, [key]).withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    candidates = (
        sharded_probes.select(
            *(col(name).alias(name) for name in (*location_keys, "share")),
            point.alias("point"),
        )
        .groupBy(key, "share")
        .cogroup(replicated_boxes.groupBy(key, "share"))
        .applyInArrow(
            lambda probe_table, box_table: kd_tree.find_candidate_boxes(
                probe_table.drop_columns("share"), box_table, CELL_KEYS
            ),
            targets.drop("second").schema,
        )
    )
    candidates = materialize(candidates.withColumn("second", lit(0)))
    results = _search_by_kd_tree(
        candidates,
        targets,
        bucket_keys,
        _UNBOUNDED_CHORD,
        0,
        points_per_task,
        target_counts=boxes,
    )
    return results.groupBy(*location_keys).agg(
        great_circle_km(least(F.min("least_chord"), lit(4.0))).alias("nearest_km")
    )


def _search_by_join(
    probes: DataFrame, targets: DataFrame, max_chord: float, max_gap_s: int
) -> DataFrame:
    """Join probes to targets by bucket. Matches are aggregated in the same task, so they are never shuffled."""
    renamed_targets = targets.withColumnsRenamed(
        {name: f"other_{name}" for name in POINT_COLUMNS}
    )
    chord = col("chord")
    gap = F.abs(col("other_second") - col("second"))
    chord_expr = squared_chord(
        unit_vector(), unit_vector("other_latitude", "other_longitude")
    )
    is_match = chord <= max_chord
    return (
        probes.join(disable_broadcast(renamed_targets), list(_BUCKET_KEYS), "left")
        .withColumn("chord", when(gap <= max_gap_s, chord_expr))
        .groupBy(*_BUCKET_KEYS, *POINT_COLUMNS)
        .agg(
            count_if(is_match).alias("n_matches"),
            F.min(when(is_match, chord)).alias("least_chord"),
            F.min(when(is_match, gap)).alias("least_gap"),
        )
        .drop(*_BUCKET_KEYS)
    )


def _search_by_kd_tree(
    probes: DataFrame,
    targets: DataFrame,
    bucket_keys: Sequence[str],
    max_chord: float,
    max_gap_s: int,
    points_per_task: int,
    target_counts: DataFrame | None = None,
) -> DataFrame:
    """Split each bucket into shards of bounded size and run a k-d tree search per pair of probe and target shards.

    Pass `target_counts`, with the target `count` for each bucket, to avoid an extra scan of the targets.
    """

    def count_shards(counts: DataFrame, shard_col: str) -> DataFrame:
        return counts.select(
            *bucket_keys, ceil_div(col("count"), points_per_task).alias(f"{shard_col}s")
        )

    if target_counts is None:
        target_counts = targets.groupBy(*bucket_keys).count()
    probe_shard_counts = count_shards(
        probes.groupBy(*bucket_keys).count(), "probe_share"
    )
    shard_counts = materialize(
        probe_shard_counts.join(
            count_shards(target_counts, "target_share"), list(bucket_keys), "left"
        ).fillna(1)
    )
    partition_keys = [*bucket_keys, "probe_share", "target_share"]

    def shard_and_replicate(
        side: DataFrame, shard_col: str, other_shard_col: str
    ) -> DataFrame:
        """Hash one side into shards and replicate it for every shard of the other side.

        The aliases avoid ambiguous column references when both sides come from the same table.
        """
        return (
            lookup_join(side, shard_counts, bucket_keys)
            .withColumn(shard_col, pmod(xxhash64(*POINT_COLUMNS), col(f"{shard_col}s")))
            .withColumn(
                other_shard_col,
                explode(sequence(lit(0), col(f"{other_shard_col}s") - 1)),
            )
            .repartition(get_shuffle_partitions(side.sparkSession), *partition_keys)
            .select(
                *(col(name).alias(name) for name in (*partition_keys, *POINT_COLUMNS)),
                unit_vector().alias("point"),
            )
        )

    left = shard_and_replicate(probes, "probe_share", "target_share")
    right = shard_and_replicate(targets, "target_share", "probe_share")
    return (
        left.groupBy(*partition_keys)
        .cogroup(right.groupBy(*partition_keys))
        .applyInArrow(
            lambda probe_table, target_table: kd_tree.search(
                probe_table, target_table, max_chord, max_gap_s
            ),
            build_schema(
                left.schema, n_matches=LONG, least_chord=DOUBLE, least_gap=LONG
            ),
        )
    )
