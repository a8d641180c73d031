"""Test the Markov chain and connected components operators against Python reference results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from splitmart.operators import linkage, markov
from splitmart.plans.behaviour.jobs import funnel_markov_conversion
from tests.comparing import assert_rows_equal, fetch_sql_rows


def reference_markov(events: list[dict]) -> list[tuple]:
    paths = defaultdict(list)
    transitions = defaultdict(Counter)
    for e in sorted(
        events, key=lambda e: (e["event_ts"], e["event_id"], e["event_name"])
    ):
        if e["variant"] in ("control", "treatment"):
            paths[e["variant"], e["user_id"], e["session_id"]].append(e["event_name"])
    for (variant, _, _), names in paths.items():
        for name, target in zip(names, [*names[1:], None]):
            if name == "purchase":
                break
            transitions[variant, name][target] += 1

    probs = defaultdict(
        float, {("control", "purchase"): 1.0, ("treatment", "purchase"): 1.0}
    )
    for _ in range(5000):
        for (variant, name), targets in transitions.items():
            weighted_sum = sum(
                count * probs[variant, target] for target, count in targets.items()
            )
            probs[variant, name] = weighted_sum / targets.total()
    return [
        (*state, targets.total(), probs[state])
        for state, targets in transitions.items()
    ]


@pytest.mark.parametrize(
    "session, data", [("spark", "small_dir"), ("large", "unruly_dir")]
)
def test_purchase_probabilities_match_reference(request, session, data):
    data_dir = request.getfixturevalue(data)
    actual = funnel_markov_conversion(request.getfixturevalue(session), data_dir)
    assert_rows_equal(
        actual, reference_markov(fetch_sql_rows(data_dir, "clean_events"))
    )


@pytest.mark.parametrize("block_size", [1, 2, 100])
def test_solution_is_independent_of_block_size(spark, monkeypatch, block_size):
    monkeypatch.setattr(markov, "NAMES_PER_BLOCK", block_size)
    counts = {
        "a": {"a": 50, "b": 1, None: 1},
        "b": {"a": 1, "purchase": 9999},
        "": {"dead_end": 2},
        "dead_end": {None: 2},
    }
    rows = [
        ("control", name, *item)
        for name, targets in counts.items()
        for item in targets.items()
    ]
    schema = "variant string, event_name string, target string, count bigint"
    actual = markov.purchase_probabilities(
        spark.createDataFrame(rows, schema), "purchase"
    )
    prob_b = 9999 / 9999.5
    expected = [
        ("a", 52, prob_b / 2),
        ("b", 10_000, prob_b),
        ("", 2, 0.0),
        ("dead_end", 2, 0.0),
    ]
    assert_rows_equal(actual.drop("variant"), expected)


def solve_with_spark_and_numpy(spark, *paths: list[str]) -> tuple:
    """Return the purchase probabilities for ``paths`` from Spark and from a dense NumPy solve."""
    transitions = Counter(pair for path in paths for pair in zip(path, path[1:]))
    state_index = {name: i for i, name in enumerate({name for name, _ in transitions})}
    matrix = np.zeros((len(state_index),) * 2)
    purchases = np.zeros(len(state_index))
    out_counts = Counter()
    for (name, target), count in transitions.items():
        out_counts[name] += count
        matrix[state_index[name], state_index[name]] += count
        purchases[state_index[name]] += count * (target == "purchase")
        if target in state_index:
            matrix[state_index[name], state_index[target]] -= count
    probs = np.linalg.solve(matrix, purchases).tolist()
    rows = [("control", *pair, count) for pair, count in transitions.items()]
    schema = "variant string, event_name string, target string, count bigint"
    actual = markov.purchase_probabilities(
        spark.createDataFrame(rows, schema), "purchase"
    )
    return actual.drop("variant"), [
        (name, out_counts[name], probs[i]) for name, i in state_index.items()
    ]


def test_chain_with_thousands_of_states_is_solved_exactly(spark):
    states = [f"name{n}" for n in random.Random(1).sample(range(5000), 5000)]
    drop_off_paths = [states[1000], None], [states[4000], states[10], None]
    assert_rows_equal(
        *solve_with_spark_and_numpy(spark, [*states, "purchase"], *drop_off_paths)
    )


def test_dense_chain_is_solved_by_block_elimination(spark, monkeypatch):
    monkeypatch.setattr(markov, "NAMES_PER_BLOCK", 12)
    walk = random.Random(2).choices([f"name{n}" for n in range(30)], k=9000)
    assert_rows_equal(
        *solve_with_spark_and_numpy(
            spark, [*walk[:6000], "purchase"], [*walk[6000:], None]
        )
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(6).sample(range(-20, 60), 80)
    pairs = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (2000, 2001),
    ]
    edges_df = spark.createDataFrame(
        [(max(p), min(p)) for p in pairs], "high bigint, low bigint"
    )
    expected = dict.fromkeys(chain, -20) | dict.fromkeys([*range(100, 400), 999], 100)
    expected |= {2000: 2000, 2001: 2000}
    assert_rows_equal(linkage.connected_components(edges_df), expected.items())
