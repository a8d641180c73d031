"""Cluster user accounts that share sessions, using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitmart.operators.marts import join_assignments
from splitmart.scaling.sizing import materialize_with_stats, stored
from splitmart.scaling.skew import lookup
from splitmart.settings import Experiment


def build_shared_session_edges(events: DataFrame) -> DataFrame:
    """Build edges from a session's users to its minimum user ID, avoiding an all-pairs join."""
    shared_sessions = (
        events.groupBy("session_id")
        .agg(F.min("user_id").alias("low"), F.max("user_id").alias("high"))
        .filter("low < high")
        .drop("high")
    )
    session_users = events.selectExpr("session_id", "user_id AS high")
    edges = lookup(
        session_users, materialize_with_stats(shared_sessions), ["session_id"], "inner"
    ).filter("low < high")
    return edges.select("high", "low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``high``-``low`` edges with the minimum node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step increases the edge count, and the number of
    iterations is logarithmic in component size.
    """
    edges = stored(edges)
    while not _is_star_forest(edges):
        edges = stored(_small_star(stored(_large_star(edges))))
    nodes = edges.selectExpr("explode(array(high, low)) AS node", "low AS component")
    return nodes.distinct()


def linked_user_clusters(
    events: DataFrame, assignments: DataFrame, experiment: Experiment
) -> DataFrame:
    """Return each linked user's cluster, its size, and whether it spans both arms."""
    components = connected_components(build_shared_session_edges(events))
    members = join_assignments(
        components.toDF("user_id", "cluster_id"), assignments
    ).drop("experiment_id")
    n_control, n_treatment = (
        F.count_if(F.col("variant") == arm) for arm in experiment.arms.values()
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_users"),
        ((n_control > 0) & (n_treatment > 0)).alias("mixed_arms"),
    )
    return lookup(members, clusters, ["cluster_id"], "inner").select(
        "user_id", "cluster_id", "cluster_users", "variant", "mixed_arms"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum among them."""
    joined = lookup(edges, _min_neighbours(edges), ["high"], "inner")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf of degree one."""
    endpoints = edges.selectExpr(
        "inline(array((high AS node, 1 AS leaf), (low AS node, 0 AS leaf)))"
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("leaf").alias("leaf"), F.count("*").alias("links")
    )
    return nodes.filter("leaf = 1 AND links > 1").isEmpty()
