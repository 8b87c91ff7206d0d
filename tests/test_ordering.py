import random
import statistics
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import count, spark_partition_id
from gridrisk.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    lookup,
    with_global_aggregates,
)
from gridrisk.operators.ordering import (
    compute_grouped_medians,
    with_running_totals,
    with_row_index,
)
from gridrisk.session import create_local_df
from tests.support import collect_sorted


def test_running_totals_match_prefix_sum(spark):
    rng = random.Random(1)
    values = sorted(
        {0.0, *(rng.choice([-1, 1]) * 10 ** rng.uniform(-3, 3) for _ in range(400))}
    )
    amounts = {group: [rng.randrange(5) for _ in values] for group in "ab"}
    rows = [(group, x, n) for group in "ab" for x, n in zip(values, amounts[group])]
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "g STRING, x DOUBLE, n LONG"
    )
    actual = sorted(with_running_totals(df, "x", ["n"], ["g"], ranged=["x"]).collect())
    assert [row.n_so_far for row in actual] == [
        *accumulate(amounts["a"]),
        *accumulate(amounts["b"]),
    ]
    assert {(row.g, row.n_total, row.x_low, row.x_high) for row in actual} == {
        (group, sum(amounts[group]), values[0], values[-1]) for group in "ab"
    }


def test_medians_are_exact_with_ties_and_across_buckets(spark):
    rng = random.Random(2)
    groups = [
        [rng.choice([-1e9, -2, 0, 1, 1.01, 7, 1e9]) for _ in range(n)]
        for n in range(1, 60)
    ]
    rows = [
        (g, float(x), n) for g, xs in enumerate(groups) for x, n in Counter(xs).items()
    ]
    counts_df = create_local_df(
        spark, [*rows, (0, None, 9), (99, None, 1)], "g INT, value DOUBLE, n LONG"
    )
    assert dict(compute_grouped_medians(counts_df, ["g"]).collect()) == dict(
        enumerate(map(statistics.median, groups))
    )


def test_only_hot_keys_are_salted(spark):
    df = spark.range(16_000).selectExpr("IF(id % 2 = 0, id, NULL) AS k")
    assert list(find_hot_keys(df, ["k"]).values()) in ([8], [9])


def test_fits_broadcast_applies_session_threshold_to_known_row_count(spark):
    assert fits_broadcast(spark.range(1), size=100_000)
    assert not fits_broadcast(
        spark.range(1).selectExpr("id", "string(id) AS a"), size=900_000
    )


def test_row_index_is_contiguous_with_skewed_sort_key(shuffling_spark):
    df = shuffling_spark.range(3000).selectExpr("id", "IF(id % 5 = 0, -id, 7) AS day")
    indexed_df = with_row_index(df, "day", "id")
    actual = indexed_df.collect()
    assert [row.position for row in actual] == list(range(3000))
    assert [(row.day, row.id) for row in actual] == sorted(
        (row.day, row.id) for row in actual
    )
    assert (
        max(n for _, n in indexed_df.groupBy(spark_partition_id()).count().collect())
        < 1500
    )


@pytest.mark.parametrize("how", ["left", "inner", "anti"])
def test_salted_lookup_matches_plain_join(shuffling_spark, how):
    df = shuffling_spark.range(500).selectExpr(
        "IF(id % 7 = 0, NULL, id % 4) AS k", "id"
    )
    lookup_df = create_local_df(
        shuffling_spark, [(1, 1), (1, 2), (2, 3), (None, 4), (9, 5)], "k LONG, v INT"
    )
    assert collect_sorted(lookup(df, lookup_df, ["k"], ["id"], how)) == collect_sorted(
        df.join(lookup_df, "k", how)
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    df = session.range(16_000).selectExpr("IF(id % 10 = 0, id, 1) AS k", "id")
    joined_df = lookup(
        df, session.range(16_000).selectExpr("id AS k", "-id AS v"), ["k"], ["id"]
    )
    partition_sizes = joined_df.groupBy(spark_partition_id()).agg(count("v")).collect()
    assert max(size for _, size in partition_sizes) < 4_000


def test_global_aggregates_of_empty_input_give_null_max_and_zero_count(spark):
    actual_df = with_global_aggregates(
        spark.range(2), "max(id) AS top", "count(*) AS n", of=spark.range(0)
    )
    assert collect_sorted(actual_df) == [(0, None, 0), (1, None, 0)]
