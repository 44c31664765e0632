"""Tests that the generic operators match plain Python results on multi-partition input."""

import random
from itertools import accumulate

import pytest

from adtally.operators.components import connected_components
from adtally.operators.filters import RowFilter, slice_rows
from adtally.operators.joins import lookup_join
from adtally.operators.ordering import (
    with_preceding_values,
    number_rows,
    with_running_totals,
)
from tests.comparing import assert_same_rows, get_final_plan
from tests.exports import day, table


def test_rows_are_numbered_by_code_point_without_gaps(spark, as_if_large):
    names = [
        f"{prefix}{i}" for prefix in ("a", "Z", "é", "\uffee", "🔥") for i in range(40)
    ]
    numbered_df = number_rows(
        table(spark, "name string", [[name] for name in names]), ["name"], "id", start=5
    )
    assert_same_rows(numbered_df, enumerate(sorted(names), start=5))


def test_number_rows_handles_empty_input(spark):
    assert number_rows(table(spark, "name string", []), ["name"], "id").collect() == []


def test_running_totals_span_partitions(spark, as_if_large):
    values = list(range(1, 101))
    totals_df = with_running_totals(
        spark.range(1, 101), ["id"], before={"earlier": "id"}, onward={"rest": "id"}
    )
    assert_same_rows(
        totals_df,
        [
            (value, cumsum - value, 5050 - cumsum + value)
            for value, cumsum in zip(values, accumulate(values))
        ],
    )


@pytest.mark.parametrize("sizes", [{1: 2, 2: 150, 3: 1}, {1: 9}])
def test_preceding_values_span_multiple_partitions(spark, as_if_large, sizes):
    rows = [
        (key, n**3, f"{key}.{n}", "x" if n == 1 else None)
        for key, size in sizes.items()
        for n in range(size)
    ]
    actual_df = with_preceding_values(
        table(spark, "key int, place bigint, text string, mark string", rows),
        "key",
        ["place"],
        latest={"last_mark": "mark"},
        recent={"texts": ("text", 4)},
    )
    preceding_by_row = {
        row: [other for other in rows if other[0] == row[0] and other[1] < row[1]]
        for row in rows
    }
    expected = [
        (
            *row,
            "x" if len(preceding) > 1 else None,
            [other[2] for other in preceding[-4:]],
        )
        for row, preceding in preceding_by_row.items()
    ]
    assert_same_rows(actual_df, expected)


def test_small_lookup_is_broadcast(spark, with_settings):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert "BroadcastHashJoin" in get_final_plan(
        lookup_join(spark.range(100), spark.range(10), ["id"])
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large, how
):
    skewed_df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN 1 WHEN id > 30 THEN id % 500 END AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    broadcast_joins = [
        line
        for line in get_final_plan(joined_df).splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert all(
        "_key_hash" in line for line in broadcast_joins
    ), "only the list of hot keys may be broadcast"
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert partition_counts_df.selectExpr("max(count) / sum(count)").first()[0] < 0.25


def test_connected_components_of_chain_star_pair_and_self_loop(spark, as_if_large):
    chain = [f"n{node_id}" for node_id in random.Random(3).sample(range(10**6), 300)]
    groups = [chain, ["hub", *(f"spoke{i}" for i in range(200))], ["p", "q"], ["loop"]]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in groups[1][1:]),
        ("p", "q"),
        ("q", "p"),
        ("loop", "loop"),
    ]
    actual = {}
    edges_df = table(spark, "a string, b string", edges)
    for node, component in connected_components(edges_df).collect():
        actual.setdefault(component, []).append(node)
    assert {root: sorted(nodes) for root, nodes in actual.items()} == {
        min(nodes): sorted(nodes) for nodes in groups
    }


def test_filter_values_are_treated_as_literals(worked_ads):
    filters = {
        "it's": RowFilter(
            name_contains="F_s", equals={"month": 1}, above={"roas": 0.5}
        ),
        "cheap": RowFilter(
            date_from=day(1, 2), date_to=day(3, 15), below={"spend_inr": 100}
        ),
        "injected": RowFilter(brand="x' OR '1' = '1"),
        "wildcard": RowFilter(name_contains="T.f%"),
        "pattern": RowFilter(name_like="b_F%"),
    }
    actual_df = slice_rows(worked_ads, filters).select("slice_name", "spend_inr")
    assert_same_rows(
        actual_df, [("it's", 100.0), ("cheap", 0.0), ("cheap", 60.0), ("pattern", 40.0)]
    )
