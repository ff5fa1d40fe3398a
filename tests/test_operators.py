"""Test the reusable operators against brute-force Python reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from homeroom.operators import components
from homeroom.operators.joins import broadcast_if_small, salted_join, prefilter_facts
from homeroom.operators.running import with_running_totals
from homeroom.operators.scopes import aggregate_by_scope
from homeroom.plans.households import household_groups


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    node_sets = set()
    while neighbours:
        component = set()
        to_visit = [next(iter(neighbours))]
        while to_visit:
            node = to_visit.pop()
            component.add(node)
            to_visit += neighbours.pop(node, ())
        node_sets.add(frozenset(component))
    return node_sets


def test_connected_components_converge_on_chain_star_and_random_graphs(
    spark, monkeypatch, capsys
):
    rng = random.Random(0)
    chain = [(node, node + 1) for node in range(20_000)]
    star = [(50_500, leaf) for leaf in range(50_000, 50_400)]
    random_edges = [
        (-rng.randrange(1, 400), -rng.randrange(1, 400)) for _ in range(200)
    ]
    edges = (
        chain
        + star
        + random_edges
        + [(90_000, 90_000), (2**63 - 1, -(2**63))]
        + chain[:5]
    )
    first_neighbours = components._first_neighbours

    def check_step(edges_df, step):
        edges_df.explain("cost")
        assert not re.search(
            r"sizeInBytes=\S+E\+", capsys.readouterr().out
        ), "runaway estimate"
        assert step < 25
        return first_neighbours(edges_df, step)

    monkeypatch.setattr(components, "_first_neighbours", check_step)
    actual = defaultdict(set)
    for row in components.connected_components(
        spark.createDataFrame(edges, ["a", "b"])
    ).collect():
        actual[row.component].add(row.node)
    assert set(map(frozenset, actual.values())) == reference_connected_components(edges)
    assert all(label in members for label, members in actual.items())


def test_households_ignore_addresses_shared_by_more_than_twelve_students(spark, tables):
    at_limit = [(student, " 1  ELM\tSt") for student in range(12)] + [
        (0, "1 elm st")
    ] * 20
    over_limit = [(student, "Shelter") for student in range(11, 24)]
    unmatched = [(30, "É St"), (31, "é St"), (32, "unknown "), (33, "Unknown")]
    actual = household_groups(
        spark, tables(contacts=at_limit + over_limit + unmatched)
    ).collect()
    singletons = [(student, student, 1) for student in [*range(12, 24), *range(30, 34)]]
    assert sorted(actual) == [(student, 0, 12) for student in range(12)] + singletons


@pytest.mark.parametrize("count", [0, 3, 500])
def test_running_totals_continue_across_range_partitions(spark, configured, count):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(count)
    rows = [
        (rng.choice([0.5, rng.random()]), key, rng.randrange(5)) for key in range(count)
    ]
    df = spark.createDataFrame(rows, "score double, key int, amount int")
    actual = with_running_totals(
        df, [desc("score"), "key"], total=col("amount")
    ).collect()
    rows.sort(key=lambda row: (-row[0], row[1]))
    totals = accumulate(amount for _, _, amount in rows)
    assert set(actual) == {(*row, total) for row, total in zip(rows, totals)}


def test_aggregate_by_scope_distinguishes_grand_total_from_null_key(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], ["school"])
    counts = aggregate_by_scope(df, {"all": [], "one": ["school"]}, F.count("*"))
    assert set(counts.collect()) == {
        (None, "all", 3),
        (None, "one", 2),
        ("a", "one", 1),
    }


def test_students_are_broadcast_only_within_row_limit(spark, capsys):
    facts, students = (spark.range(count).toDF("sa_scholar_id") for count in (10, 3))
    assert prefilter_facts(facts, students, max_rows=3).count() == 3
    assert prefilter_facts(facts, students, max_rows=2) is facts
    for max_rows, strategy in ((3, "BroadcastHashJoin"), (2, "SortMergeJoin")):
        joined = facts.join(
            broadcast_if_small(students, max_rows=max_rows), "sa_scholar_id"
        )
        joined.explain()
        assert strategy in capsys.readouterr().out and joined.count() == 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_balances_skewed_keys_and_matches_plain_join(
    spark, configured, how
):
    configured(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id)
    facts = spark.range(9000).select(key.alias("key"), row_id.alias("salt_of_key"))
    lookup = spark.createDataFrame(
        [(7, "a"), (7, "b"), (4, "c"), (None, "d")], ["key", "name"]
    )
    joined = salted_join(facts, lookup, "key", how)
    rows = joined.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:-1] for row in rows) == Counter(
        facts.join(lookup, "key", how).collect()
    )
    assert max(Counter(row.task for row in rows).values()) < 1.5 * len(rows) / 16
    assert salted_join(facts.limit(0), lookup, "key", how).collect() == []
