"""Compute connected components and forest roots, each in a logarithmic number of Spark iterations."""

from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from embergrid.operators import union_find
from embergrid.operators.joins import find_hot_keys, lookup_join, salted_join
from embergrid.sources.workspace import materialize, materialize_as_table

# Pickle the helper module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(union_find)

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (vertex, component) for the edge list (a, b), labelling each component with its minimum vertex.

    While the graph has more than `edges_per_task` edges, apply randomised contraction: rank the vertices
    in a new pseudo-random order and merge each into the lowest-ranked of itself and its neighbours. Each
    iteration removes a constant fraction of the vertices, regardless of graph diameter (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). One task runs union-find on the bounded remainder.
    """
    edges = materialize(_normalise_edges(edges))
    contractions = []
    while edges.count() > edges_per_task:
        leaders = materialize_as_table(_choose_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            joined = lookup_join(
                edges, leaders.withColumnRenamed("vertex", endpoint), [endpoint]
            )
            edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = materialize_as_table(_normalise_edges(edges))

    labels = materialize(
        edges.coalesce(1).mapInArrow(
            union_find.label_edges, "vertex long, component long"
        )
    )
    for leaders in reversed(contractions):
        propagated = lookup_join(
            leaders, labels.withColumnRenamed("vertex", "leader"), ["leader"], "left"
        )
        labels = materialize_as_table(
            propagated.select(
                "vertex", coalesce("component", "leader").alias("component")
            )
        )
    return _relabel_by_min_vertex(labels) if contractions else labels


def trace_to_roots(parents: DataFrame) -> DataFrame:
    """Find the root of each node in an acyclic (node, parent) relation and return (node, root, hops).

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor, doubling the
    distance covered. Only unresolved nodes advance to the next iteration. A resolved node that no pointer jumped
    through has no descendants at that distance or beyond, so later iterations do not read it.
    """
    pointers = materialize(
        parents.select(
            "node",
            coalesce("parent", "node").alias("ancestor"),
            col("parent").isNotNull().cast("int").alias("hops"),
            col("parent").isNull().alias("arrived"),
        )
    )
    resolved, resolved_ancestors = [], []
    while True:
        resolved.append(
            pointers.filter("arrived").selectExpr("node", "ancestor AS root", "hops")
        )
        unresolved = pointers.filter("NOT arrived").selectExpr(
            "node", "ancestor AS via", "hops"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, resolved)
        jumps = pointers.selectExpr(
            "node AS via", "ancestor", "hops AS more_hops", "arrived"
        )
        ancestor_lookup = reduce(DataFrame.union, resolved_ancestors, jumps)
        joined = salted_join(
            unresolved, ancestor_lookup, find_hot_keys(unresolved, ["via"])
        )
        pointers = materialize(
            joined.withColumn("hops", col("hops") + col("more_hops"))
        )
        resolved_ancestors = [
            pointers.filter("arrived").select(*jumps.columns).distinct()
        ]


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked = (
        struct(xxhash64(endpoint, lit(seed)).alias("rank"), col(endpoint).alias("id"))
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("vertex"), least(*ranked).alias("offer")
    )
    return candidates.groupBy("vertex").agg(
        min_by("offer.id", "offer.rank").alias("leader")
    )


def _relabel_by_min_vertex(labels: DataFrame) -> DataFrame:
    min_vertices = materialize(
        labels.groupBy("component").agg(F.min("vertex").alias("name"))
    )
    return materialize(
        lookup_join(labels, min_vertices, ["component"]).selectExpr(
            "vertex", "name AS component"
        )
    )
