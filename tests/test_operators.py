"""Tests for the generic operators: correctness against brute-force results and data skew handling."""

from itertools import combinations, groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when, xxhash64

from shelfsync.operators import ordered
from shelfsync.operators.graphs import connected_components, find_roots, traverse_links
from shelfsync.operators.intervals import min_overlapping_id, sweep_overlaps
from shelfsync.operators.keyed import (
    semi_join,
    latest_per_key,
    lookup_join,
    deduplicate_new_rows,
)
from shelfsync.operators.similarity import _candidate_pairs, similar_names
from tests.support import executed_plan, collect_rows, settings


def test_latest_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    records = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "oldest"),
        ("b", None, "only"),
    ]
    latest_df = latest_per_key(
        spark.createDataFrame(records, "key string, version int, value string"),
        ["key"],
        ["version"],
    )
    assert collect_rows(latest_df) == [("a", 2, None), ("b", None, "only")]


def test_latest_per_key_applies_group_limit_before_shuffle(spark):
    plan = executed_plan(
        latest_per_key(
            spark.range(0, 100, 1, 4).withColumn("key", col("id") % 3), ["key"], ["id"]
        )
    )
    before_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle


def test_lookup_and_semi_joins_allow_aqe_skew_splitting(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    facts_df = spark.range(0, 50_000, 1, 8).withColumn(
        "key", when(col("id") % 10 > 0, -1).otherwise(col("id"))
    )
    with settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(
            lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        )
        assert "skew=true" in executed_plan(semi_join(facts_df, facts_df, ["key"]))


def test_deduplicate_new_rows_drops_duplicates_and_existing_keys(spark):
    incoming_df = spark.createDataFrame(
        [(key, key.upper()) for key in "abbbcdd"], "key string, text string"
    )
    existing_df = spark.createDataFrame([(key,) for key in "cdee"], "key string")
    assert collect_rows(deduplicate_new_rows(incoming_df, existing_df, ["key"])) == [
        ("a", "A"),
        ("b", "B"),
    ]


@pytest.fixture(
    params=["1000000", "3", "40"], ids=["whole groups", "tiny ranges", "wide ranges"]
)
def any_range_width(spark, request):
    with settings(spark, {ordered.ROWS_PER_RANGE_SETTING: request.param}):
        yield


def sequence_rows() -> list[tuple]:
    rng = Random(1)
    return sorted(
        (rng.choice("hhhhhhab") if i else "z", str(i), rng.choice([None, 1, 1, -4, 9]))
        for i in range(400)
    )


def test_ordered_scan_matches_brute_force(spark, any_range_width):
    df = spark.createDataFrame(sequence_rows(), "key string, at string, value int")
    value = col("value")
    scanned_df = ordered.OrderedGroups(["key"], ["at"], like=df).scan(
        df,
        before=ordered.previous_row("value"),
        after=ordered.next_row("value"),
        sum_before=ordered.sum_before(value),
        max_before=ordered.max_before(value),
        position=ordered.row_index(),
        rows_after=ordered.count_after(),
        sum_after=ordered.sum_after(value),
    )
    expected = []
    for _, group in groupby(sequence_rows(), lambda row: row[0]):
        group_rows = list(group)
        for index, row in enumerate(group_rows):
            preceding = [
                other[2] for other in group_rows[:index] if other[2] is not None
            ]
            neighbours = [
                group_rows[i][2:] if 0 <= i < len(group_rows) else None
                for i in (index - 1, index + 1)
            ]
            following = [other[2] or 0 for other in group_rows[index + 1 :]]
            preceding_max = max(preceding, default=None)
            expected.append(
                (
                    *row,
                    *neighbours,
                    sum(preceding),
                    preceding_max,
                    index,
                    len(following),
                    sum(following),
                )
            )
    assert collect_rows(scanned_df) == expected


def test_collapse_consecutive_rows(spark, any_range_width):
    df = spark.createDataFrame(sequence_rows(), "key string, at string, value int")
    collapsed_df = ordered.collapse_consecutive_rows(
        df, ordered.OrderedGroups(["key"], ["at"], like=df), ["value"], ["at"]
    )
    expected = []
    for _, group in groupby(sequence_rows(), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(group, lambda row: row[2])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (*run[0], run_no, len(run), end)
            for run_no, (run, end) in enumerate(zip(runs, ends), 1)
        ]
    assert collect_rows(collapsed_df, "key", "at", "value", "stretch_no", "length") == [
        expected_row[:-1] for expected_row in expected
    ]
    assert [
        row["next"] and row["next"]["at"]
        for row in collapsed_df.orderBy("key", "at").collect()
    ] == [expected_row[-1] for expected_row in expected]


def test_only_skewed_groups_are_split_into_balanced_ranges(spark):
    df = spark.range(90_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 5_000)
    )
    with settings(spark, {ordered.ROWS_PER_RANGE_SETTING: "3000"}):
        ranged_df = ordered.OrderedGroups(["key"], ["id"], like=df)._with_range(df)
    assert collect_rows(ranged_df.filter("_range > 0").select("key").distinct()) == [
        (-1,)
    ]
    assert (
        ranged_df.groupBy("key", "_range").count().agg(F.max("count")).first()[0]
        < 6_000
    )


def test_find_roots(spark):
    rng = Random(2)
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {node: rng.randrange(100, node) for node in range(103, 150)}

    def find_root_and_depth(node, depth=0):
        return (
            find_root_and_depth(parents[node], depth + 1)
            if node in parents
            else (node, depth)
        )

    links_df = spark.createDataFrame(
        list(parents.items()), "node bigint, parent bigint"
    )
    assert collect_rows(find_roots(links_df)) == [
        (node, *find_root_and_depth(node)) for node in sorted(parents)
    ]


def test_traverse_links_stops_at_cycles_and_terminal_nodes(spark):
    targets = {node: node + 1 for node in range(40)} | {
        40: 7,
        100: 100,
        200: 202,
        201: 200,
        202: 203,
    }
    expected = {}
    for node in (0, 100, 200, 300):
        steps = 0
        while node is not None and node not in expected:
            expected[node], node, steps = steps, targets.get(node), steps + 1
    links_df = spark.createDataFrame(list(targets.items()), "node int, target int")
    start_nodes_df = spark.createDataFrame([(0,), (100,), (200,), (300,)], "node int")
    assert dict(collect_rows(traverse_links(links_df, start_nodes_df))) == expected


def test_connected_components(spark):
    rng = Random(3)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, spoke) for spoke in range(400, 450)),
        (7, 7),
        (900, 900),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert collect_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ) == sorted(expected.items())


def test_interval_overlaps(spark, any_range_width):
    rng = Random(4)
    starts = [rng.randrange(300) for _ in range(150)]
    intervals = [
        (n, n % 2, start, start + rng.choice([1, 1, 2, 5, 40]))
        for n, start in enumerate(starts)
    ]
    overlapping_ids = {
        a[0]: [
            b[0]
            for b in intervals
            if a != b and a[1] == b[1] and a[2] < b[3] and b[2] < a[3]
        ]
        for a in intervals
    }
    overlaps_df = sweep_overlaps(
        spark.createDataFrame(intervals, "id int, shop int, start int, end int"),
        ["shop"],
    )
    assert dict(collect_rows(overlaps_df, "id", "overlaps")) == {
        n: len(ids) for n, ids in overlapping_ids.items()
    }
    assert dict(collect_rows(min_overlapping_id(overlaps_df, ["shop"]))) == {
        n: min(ids) for n, ids in overlapping_ids.items() if ids
    }


def test_similar_names_matches_brute_force_across_name_lengths(spark):
    rng = Random(5)
    vocabulary = [f"w{i}" for i in range(600)]
    names = {"w1", "w1 w1"}
    for size in [
        *range(2, 22),
        30,
        47,
        48,
        49,
        55,
        59,
        60,
        61,
        62,
        75,
        90,
        101,
        120,
        210,
        450,
    ]:
        base_words = rng.sample(vocabulary, size)
        for _ in range(14):
            sampled_words = rng.sample(base_words, size - rng.randint(0, size // 5 + 1))
            names.add(
                " ".join(
                    sampled_words
                    + rng.sample(vocabulary, rng.randint(0, size // 8 + 1))
                )
            )
    words = {name: set(name.split()) for name in names}
    jaccard_scores = (
        (a, b, len(words[a] & words[b]) / len(words[a] | words[b]))
        for a, b in combinations(sorted(names), 2)
    )
    similar_df = similar_names(
        spark.createDataFrame(
            [(name,) for name in [*names, "w1", "", None]], "name string"
        )
    )
    assert collect_rows(similar_df) == [
        pair for pair in jaccard_scores if pair[2] >= 0.8
    ]


@pytest.mark.parametrize(("shared", "own"), [(4, 1), (20, 3), (70, 10)])
def test_dissimilar_templated_names_produce_no_candidate_pairs(spark, shared, own):
    words = [xxhash64(lit(word)) for word in range(shared)] + [
        xxhash64("id", lit(word)) for word in range(own)
    ]
    assert _candidate_pairs(
        spark.range(300).withColumns({"words": array(*words), "size": lit(len(words))})
    ).isEmpty()


@pytest.mark.parametrize(("names", "size"), [(8_000, 20), (600, 150)])
def test_long_names_without_rare_words_produce_few_candidate_pairs(spark, names, size):
    rng = Random(8)
    vocabulary = [rng.getrandbits(63) for _ in range(10 * size)]
    names_table = pa.table(
        {
            "id": range(names),
            "words": [rng.sample(vocabulary, size) for _ in range(names)],
        }
    )
    assert (
        _candidate_pairs(
            spark.createDataFrame(names_table)
            .repartition(8)
            .withColumn("size", lit(size))
        ).count()
        < 5 * names
    )
