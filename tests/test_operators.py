"""Test generic operators against brute-force reference implementations on skewed data."""

import random
import re
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageflow.operators.components import connected_components
from stageflow.operators.constraints import count_key_violations_by_block
from stageflow.operators.dedupe import keep_last
from stageflow.operators.joins import lookup_join
from stageflow.operators.merge import insert_if_absent
from stageflow.operators.running import add_running_totals
from stageflow.operators.similarity import find_similar_pairs
from stageflow.operators.surrogate_keys import assign_surrogate_keys
from stageflow.schemas import BIGINT, INT, TEXT, build_schema
from stageflow.sources.literals import create_literal_table
from tests.support.brute_force import edit_distance, find_connected_components
from tests.support.tables import (
    in_order,
    get_query_plan,
    collect_sorted_rows,
    session_settings,
)

KEYED_SCHEMA = build_schema(row_id=BIGINT, key=TEXT)


def make_skewed_rows(count: int) -> list[tuple[int, str | None]]:
    """Generate rows where one third share a hot key and another third have a null key."""
    return [
        (row_id, ["hot", None, f"key{row_id % 1_000}"][row_id % 3])
        for row_id in range(count)
    ]


def largest_partition_share(df: DataFrame) -> float:
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("limit", ["10MB", "100", "-1"])
def test_lookup_join_matches_plain_join_with_and_without_broadcast(spark, limit, how):
    df = create_literal_table(spark, KEYED_SCHEMA, make_skewed_rows(3_000))
    lookup_df = create_literal_table(
        spark,
        build_schema(key=TEXT, value=INT),
        [("hot", 1), (None, 2), ("key5", 3), ("unused", 4)],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = lookup_join(df, lookup_df, "key", spread_by="row_id", how=how)
        assert ("Broadcast" in get_query_plan(joined_df)) == (limit == "10MB")
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "key", how)
        )


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(spark):
    df = create_literal_table(spark, KEYED_SCHEMA, make_skewed_rows(30_000))
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        joined_df = lookup_join(
            df, df.select("key").distinct(), "key", spread_by="row_id"
        )
        assert (
            largest_partition_share(joined_df)
            < 1 / 3
            < largest_partition_share(df.repartition("key"))
        )


def test_keep_last_shuffles_one_row_per_key_and_input_partition(spark):
    rows = make_skewed_rows(3_000)
    latest_df = keep_last(
        create_literal_table(spark, KEYED_SCHEMA, rows), ["key"], ["row_id"]
    )
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", get_query_plan(latest_df)
    )
    assert collect_sorted_rows(latest_df, "key", "row_id") == in_order(
        {key: row_id for row_id, key in rows}.items()
    )


def test_block_check_detects_duplicate_and_null_integer_keys(spark):
    assert (
        collect_sorted_rows(
            count_key_violations_by_block(spark.range(-640, 640), ["id"]), "surplus"
        )
        == [(0,)] * 20
    )
    unique_rows = list(
        product([-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**32, 2**63 - 1], "ab")
    )
    for invalid_rows in ([], [(63, "a")], [(-1, "b"), (-1, "b"), (None, "a")]):
        df = create_literal_table(spark, KEYED_SCHEMA, unique_rows + invalid_rows)
        assert count_key_violations_by_block(df, ["key", "row_id"]).agg(
            F.sum("surplus")
        ).first()[0] == len(invalid_rows)


def test_insert_if_absent_adds_null_key_only_once(spark):
    batch_df = create_literal_table(spark, KEYED_SCHEMA, [(2, "a"), (3, None)])
    merged_df = insert_if_absent(
        create_literal_table(spark, KEYED_SCHEMA, [(1, "a")]), batch_df, ["key"]
    )
    assert collect_sorted_rows(insert_if_absent(merged_df, batch_df, ["key"])) == [
        (1, "a"),
        (3, None),
    ]


def test_surrogate_keys_are_distinct_nearly_dense_and_independent_of_partitioning(
    spark,
):
    results = [
        collect_sorted_rows(
            assign_surrogate_keys(
                spark.range(20_000).repartition(num_partitions),
                "new_id",
                ["id"],
                F.lit(500),
                lanes=16,
            )
        )
        for num_partitions in (1, 7)
    ]
    ids = {new_id for _, new_id in results[0]}
    assert results[0] == results[1]
    assert len(ids) == 20_000 and 500 < min(ids) and max(ids) < 23_000


def test_running_totals_match_single_window_per_key(spark):
    rng = random.Random(2)
    rows = [
        (*row, *rng.choices([None, *range(-9, 99)], k=2))
        for row in make_skewed_rows(4_000)
    ]
    df = create_literal_table(
        spark, build_schema(row_id=BIGINT, key=TEXT, amount=BIGINT, level=BIGINT), rows
    )
    key_window = Window.partitionBy("key").orderBy("row_id")
    expected_df = df.select(
        "*",
        F.zeroifnull(F.sum("amount").over(key_window)),
        F.max("level").over(key_window),
    )
    actual_df = add_running_totals(
        df,
        ["key"],
        F.expr("row_id DIV 50"),
        ["row_id"],
        sums=["amount"],
        maxima=["level"],
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(range(150)),
        *pairwise(rng.sample(range(200, 400), 200)),
        *[(999, leaf) for leaf in range(500, 900)],
        *[
            (rng.randrange(1_000, 1_400), rng.randrange(1_000, 1_400))
            for _ in range(250)
        ],
        (5_000, 5_000),
    ]
    components_df = connected_components(
        create_literal_table(spark, build_schema(one=BIGINT, other=BIGINT), edges)
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    )


def assert_all_near_pairs_are_found(
    spark, left: set[str], right: set[str], crowded_above: int
) -> None:
    input_dfs = [
        create_literal_table(spark, build_schema(text=TEXT), zip(texts))
        for texts in (left, right)
    ]
    distances = [
        (left_text, right_text, edit_distance(left_text, right_text))
        for left_text, right_text in product(left, right)
    ]
    assert collect_sorted_rows(find_similar_pairs(*input_dfs, crowded_above)) == sorted(
        pair for pair in distances if pair[2] <= 2
    )


@pytest.mark.parametrize("crowded_above", [0, 3, 1_000])
def test_finds_similar_pairs_among_misspelled_and_numbered_names(spark, crowded_above):
    rng = random.Random(4)

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "x", "é", "😀"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    names = {
        "",
        *(f"vendor hub {number}" for number in range(40)),
        *("abcdefghijklmnopq"[:length] for length in range(18)),
    }
    assert_all_near_pairs_are_found(
        spark, {add_typos(name) for name in sorted(names) * 8}, names, crowded_above
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    *[st.sets(st.text("ab😀", max_size=9), min_size=20, max_size=60)] * 2,
    st.sampled_from([2, 1_000]),
)
def test_finds_similar_pairs_among_arbitrary_short_strings(
    spark, left, right, crowded_above
):
    assert_all_near_pairs_are_found(spark, left, right, crowded_above)
