"""Estimate purchase probabilities from an absorbing Markov chain of session events."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitmart.frames import explode_rows
from splitmart.operators.cleaning import has_event_name
from splitmart.operators.inference import filter_to_arms
from splitmart.scaling.ordering import add_running_aggregate
from splitmart.scaling.scratch import cut_lineage
from splitmart.scaling.sizing import stored
from splitmart.scaling.skew import lookup
from splitmart.settings import Events, Experiment

PATH_KEYS = ["user_id", "session_id"]
ORDER_COLUMNS = ["event_ts", "event_id", "event_name"]
STATE_KEYS = ["variant", "event_name"]
TARGET_KEYS = ["variant", "target"]

# Maximum number of event names solved in one dense linear system (a 32 MB matrix).
NAMES_PER_BLOCK = 2000


def count_transitions(
    events: DataFrame, arms: DataFrame, event_settings: Events, experiment: Experiment
) -> DataFrame:
    """Count transitions per arm from each event name to a ``target``; a null target is an exit.

    A path holds the events of one user and session up to its first purchase. Purchases sort above
    all other events, so a single running maximum yields either an event's predecessor or an
    earlier purchase that ended the path.
    """
    is_purchase = has_event_name(event_settings.purchase).alias("bought")
    steps = events.select(
        *PATH_KEYS, F.struct(is_purchase, *ORDER_COLUMNS).alias("step")
    )
    user_transitions = (
        add_running_aggregate(
            steps,
            PATH_KEYS,
            [f"step.{name}" for name in ORDER_COLUMNS],
            F.max,
            "step",
            "previous",
        )
        .where("previous.bought IS NOT TRUE")
        .selectExpr(
            "user_id", "previous.event_name AS source", "step.event_name AS name"
        )
        .groupBy("user_id", "source", "name")
        .count()
    )
    # Count every event as an exit, then subtract one exit for each outgoing transition.
    count_deltas = explode_rows(
        [
            {"event_name": F.col("name"), "target": None, "count": F.col("count")},
            {"event_name": F.col("source"), "target": None, "count": -F.col("count")},
            {
                "event_name": F.col("source"),
                "target": F.col("name"),
                "count": F.col("count"),
            },
        ]
    )
    variants = filter_to_arms(arms, experiment).select("user_id", "variant")
    return (
        lookup(user_transitions, variants, ["user_id"], "inner", skewed_like=events)
        .select("variant", count_deltas)
        .where(~has_event_name(event_settings.purchase))
        .groupBy(*STATE_KEYS, "target")
        .agg(F.sum("count").alias("count"))
    )


def purchase_probabilities(transitions: DataFrame, purchase: str) -> DataFrame:
    """Return the transition count and probability of reaching ``purchase`` per arm and event name.

    Every observed path terminates, so each chain is absorbing and its linear system has a unique
    solution. State elimination solves it exactly for any number of event names: each pass computes
    the exit probabilities of a subset of states and redirects their incoming edges. Usually a
    single pass covers all states.
    """
    transitions = cut_lineage(transitions)
    edges = transitions.where("count > 0").withColumn(
        "count", F.col("count").cast("double")
    )
    eliminated = []
    while (
        num_excess := edges.select("event_name").distinct().count() - NAMES_PER_BLOCK
    ) > 0:
        eliminated.append(stored(_select_independent_state_exits(edges, num_excess)))
        edges = stored(_eliminate_states(edges, eliminated[-1]))

    is_purchase = F.col("target").eqNullSafe(purchase).cast("double")
    probability_agg = F.least(F.sum(F.col("chance") * F.col("buys")), F.lit(1.0)).alias(
        "buys"
    )
    probabilities = (
        _solve_block_exits(edges)
        .withColumn("buys", is_purchase)
        .groupBy(*STATE_KEYS)
        .agg(probability_agg)
    )
    for exits in reversed(eliminated):
        probabilities = stored(probabilities)
        joined = lookup(exits, probabilities.toDF(*TARGET_KEYS, "buys"), TARGET_KEYS)
        solved = (
            joined.withColumn("buys", F.coalesce("buys", is_purchase))
            .groupBy(*STATE_KEYS)
            .agg(probability_agg)
        )
        probabilities = probabilities.unionByName(solved)
    totals = transitions.groupBy(*STATE_KEYS).agg(F.sum("count").alias("transitions"))
    return totals.join(
        probabilities.withColumnRenamed("buys", "purchase_probability"), STATE_KEYS
    )


def _select_independent_state_exits(edges: DataFrame, num_excess: int) -> DataFrame:
    """Select states to eliminate and return their exit probability (``chance``) per ``target``.

    States with a lower degree than all their neighbours form an independent set, so they can all
    be eliminated at once; in a long chain that is a third of the states. If the set is small, the
    graph is dense, and a block of the lowest-degree event names is eliminated instead.
    """
    non_loop_edges = edges.where("NOT target <=> event_name")
    undirected_edges = non_loop_edges.selectExpr(
        "variant",
        "stack(2, event_name, target, target, event_name) AS (event_name, target)",
    )
    rank = F.struct(F.count("*"), F.xxhash64("event_name"), "event_name").alias("rank")
    states = (
        undirected_edges.groupBy(*STATE_KEYS)
        .agg(rank)
        .join(edges.select(*STATE_KEYS).distinct(), STATE_KEYS)
    )
    states = stored(states)
    neighbours = lookup(
        undirected_edges, states.toDF(*TARGET_KEYS, "rank"), TARGET_KEYS, "inner"
    )
    min_ranks = neighbours.groupBy(*STATE_KEYS).agg(F.min("rank").alias("lowest"))
    independent_set = stored(
        states.join(min_ranks, STATE_KEYS, "left").where(
            "lowest IS NULL OR rank < lowest"
        )
    )
    block_size = min(num_excess, NAMES_PER_BLOCK)
    if 4 * independent_set.count() < block_size:
        ranked_names = (
            states.groupBy("event_name")
            .agg(F.max("rank").alias("rank"))
            .orderBy("rank")
        )
        block_names = stored(ranked_names.limit(block_size).select("event_name"))
        return _solve_block_exits(
            lookup(edges, block_names, ["event_name"], "left_semi")
        )
    totals = (
        non_loop_edges.groupBy(*STATE_KEYS)
        .agg(F.sum("count").alias("total"))
        .join(independent_set, STATE_KEYS)
    )
    return lookup(non_loop_edges, totals, STATE_KEYS, "inner").selectExpr(
        *STATE_KEYS, "target", "count / total AS chance"
    )


def _eliminate_states(edges: DataFrame, exits: DataFrame) -> DataFrame:
    """Remove the states in ``exits`` and redirect their incoming edges to their exit targets."""
    remaining = lookup(
        edges, exits.select(*STATE_KEYS).distinct(), STATE_KEYS, "left_anti"
    )
    return (
        lookup(
            remaining,
            exits.toDF(*TARGET_KEYS, "beyond", "chance"),
            TARGET_KEYS,
            skewed_like=edges,
        )
        .groupBy(*STATE_KEYS, F.expr("if(chance IS NULL, target, beyond) AS target"))
        .agg(F.expr("sum(count * coalesce(chance, 1)) AS count"))
    )


def _solve_block_exits(edges: DataFrame) -> DataFrame:
    """Solve for a block's exit probabilities (``chance``), given all its states' outgoing edges."""

    def solve_variant(pdf: pd.DataFrame) -> pd.DataFrame:
        source_idx, event_names = pd.factorize(pdf["event_name"], sort=True)
        target_idx = event_names.get_indexer(pdf["target"])
        counts = pdf["count"].to_numpy()
        in_block = target_idx >= 0
        exit_idx, exit_targets = pd.factorize(
            pdf["target"][~in_block], use_na_sentinel=False
        )
        lhs = np.diag(np.bincount(source_idx, counts))
        rhs = np.zeros((len(event_names), len(exit_targets)))
        lhs[source_idx[in_block], target_idx[in_block]] -= counts[in_block]
        rhs[source_idx[~in_block], exit_idx] = counts[~in_block]
        probabilities = np.linalg.solve(lhs, rhs)
        rows, columns = np.nonzero(probabilities > 0)
        exits = {"event_name": event_names[rows], "target": exit_targets[columns]}
        return pd.DataFrame(exits).assign(
            chance=probabilities[rows, columns], variant=pdf.variant[0]
        )

    schema = "variant string, event_name string, target string, chance double"
    return edges.groupBy("variant").applyInPandas(solve_variant, schema)
