"""Check the generic operators against brute-force results, using the code paths for large tables."""

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from deedwatch.operators import validation as rules
from deedwatch.operators.compare import two_way_diff
from deedwatch.operators.graph import resolve_roots, connected_components
from deedwatch.operators.joins import lookup_join, skewed_lookup_join
from deedwatch.operators.running import (
    count_before,
    last_before,
    max_before,
    min_before,
    sum_before,
    with_running_aggregates,
)
from deedwatch.operators.seq_index import build_seq_index, unpacked, with_rank
from deedwatch.operators.similarity import find_near_pairs
from tests.builders import to_multiset, get_physical_plan, collect_sorted_rows


def largest_partition_fraction(df):
    sizes = collect_sorted_rows(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("group_by", [["key"], []])
def test_running_aggregates_carry_across_partitions(spark, as_if_large, group_by):
    choice = random.Random(3).choice
    rows = [
        (
            choice(["hot"] * 8 + ["a", "z", None]),
            position,
            choice([None] * 30 + [-4, 0, 9]),
        )
        for position in range(300)
    ]
    value = F.col("value")
    result_df = with_running_aggregates(
        spark.createDataFrame(rows, "key string, place int, value int"),
        group_by=group_by,
        order_by=["place"],
        n=count_before(),
        total=sum_before(value),
        low=min_before(value),
        high=max_before(value),
        last=last_before(value),
    )

    def compute_expected_row(key, position, current_value):
        preceding = [row[2] for row in rows[:position] if not group_by or row[0] == key]
        non_null = [number for number in preceding if number is not None]
        min_max = min(non_null, default=None), max(non_null, default=None)
        return (
            key,
            position,
            current_value,
            len(preceding),
            sum(non_null),
            *min_max,
            non_null[-1] if non_null else None,
        )

    assert to_multiset(result_df.collect()) == to_multiset(
        compute_expected_row(*row) for row in rows
    )


def test_seq_index_ranks_match_sorted_list(spark, as_if_large):
    seqs = [-(2**63), -65, -64, -1, *range(62, 130), 191, 192, 2**63 - 1]
    probes = [-(2**63), -100, -2, 0, 63, 64, 130, 191, 5000, 2**63 - 1]

    def compute_expected_row(seq):
        return (
            seq,
            sum(other <= seq for other in seqs),
            max((other for other in seqs if other < seq), default=None),
        )

    events_df, cursors_df = (
        spark.createDataFrame(zip(values), "seq bigint")
        for values in ([*seqs, *seqs, None], probes)
    )
    index = build_seq_index(events_df, cursors_df)
    assert collect_sorted_rows(unpacked(index)) == list(map(compute_expected_row, seqs))
    assert collect_sorted_rows(with_rank(cursors_df, index)) == list(
        map(compute_expected_row, probes)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    df = spark.range(600).selectExpr(
        "id", "CASE WHEN id < 300 THEN 1 WHEN id < 450 THEN id END AS key"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (301, "c"), (None, "d")], "key bigint, text string"
    )
    assert to_multiset(
        skewed_lookup_join(df, lookup_df, ["key"], how).collect()
    ) == to_multiset(df.join(lookup_df, "key", how).collect())


def test_salted_lookup_distributes_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(4000).selectExpr("id", "if(id < 3600, 1, id) AS key")
    assert (
        largest_partition_fraction(
            skewed_lookup_join(df, spark.range(10).toDF("key"), ["key"])
        )
        < 0.35
    )


def test_small_batch_lookup_filters_large_table_before_shuffle(spark):
    lookup_df = spark.range(5_000_000).selectExpr("id", "-id AS negated")
    joined_df = lookup_join(spark.range(-1, 2), lookup_df, ["id"])
    assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [(-1, None), (0, 0), (1, -1)]


def test_two_way_diff_is_null_safe_and_symmetric(spark):
    left_df = spark.createDataFrame(
        [(1, None), (1, None), (2, ""), (None, None)], "a int, b string"
    )
    right_df = spark.createDataFrame(
        [(1, None), (2, None), (2, None), (None, None)], "a int, b string"
    )
    assert collect_sorted_rows(two_way_diff(left_df, right_df, ["a", "b"])) == [
        (2, None, "extra"),
        (2, "", "missing"),
    ]
    assert collect_sorted_rows(two_way_diff(right_df, left_df, ["a", "b"])) == [
        (2, None, "missing"),
        (2, "", "extra"),
    ]
    assert collect_sorted_rows(two_way_diff(left_df, left_df, ["a", "b"])) == []


def test_resolve_roots_handles_long_and_merging_chains(spark):
    edges_df = spark.range(700).selectExpr(
        "id AS node", "id + 2 - id % 2 AS target", "1L AS steps"
    )
    assert collect_sorted_rows(resolve_roots(edges_df, ["steps"])) == [
        (node, 700, 350 - node // 2) for node in range(700)
    ]


def test_connected_components_match_expected_groups(spark):
    members = random.Random(5).sample(range(1000), 200)
    edges = [
        (member, position + offset)
        for position, member in enumerate(members[:120])
        for offset in (0, 1)
    ]
    edges += [(member, -1) for member in members[120:190]] + [
        (member, None) for member in members[185:]
    ]
    expected_groups = [
        (members[:120], 121),
        (members[120:190], 1),
        *(([member], 0) for member in members[190:]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "member bigint, link int"), "member", "link"
    )
    assert collect_sorted_rows(
        components_df, "member", "group_id", "n_members", "n_links"
    ) == sorted(
        (member, min(group), len(group), n_links)
        for group, n_links in expected_groups
        for member in group
    )


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def test_near_pairs_match_brute_force_comparison(spark, as_if_large):
    rng = random.Random(7)

    def add_typos(text):
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "0", "å", "\U0001f3e0"])
                + text[position + rng.randrange(2) :]
            )
        return text

    def generate_rows():
        base_strings = [
            "",
            "12",
            "00012345678",
            "0123456789abcdefg",
            "0123456789abcdefghijklmn",
        ]
        return sorted(
            {
                (group, add_typos(rng.choice(base_strings)))
                for group in [1] * 70 + [2] * 8
            }
        )

    left, right = generate_rows(), generate_rows()
    dfs = (
        spark.createDataFrame(rows, f"g int, {name} string")
        for rows, name in [(left, "a"), (right, "b")]
    )
    all_pairs = [
        (group, a, b, edit_distance(a, b))
        for group, a in left
        for other_group, b in right
        if group == other_group
    ]
    assert to_multiset(
        find_near_pairs(*dfs, ["g"], "a", "b", 2).collect()
    ) == to_multiset(row for row in all_pairs if row[3] <= 2)


def test_validation_rejects_row_on_first_failing_rule(spark):
    rows = [
        (1, "+07", "a"),
        (2, None, "a"),
        (3, "11", None),
        (4, "5", "a"),
        (5, "10", "\t"),
        (6, "7 ", "a"),
    ]
    not_five = rules.custom_rule(lambda size: size != 5, "must not be five")
    fields = [
        rules.Field(
            "raw",
            [rules.integer("int"), rules.in_range(1, 10), not_five, rules.default(3)],
            into="size",
        ),
        rules.Field("name", [rules.required(), rules.non_blank()]),
    ]
    validated_df = rules.validate(
        spark.createDataFrame(rows, "id int, raw string, name string"), fields
    )
    assert collect_sorted_rows(validated_df, "id", "size", "bad_field", "problem") == [
        (1, 7, None, None),
        (2, 3, None, None),
        (3, None, "raw", "must be between 1 and 10"),
        (4, None, "raw", "must not be five"),
        (5, None, "name", "must not be blank"),
        (6, None, "raw", "must be a valid integer"),
    ]
