import random
from collections import defaultdict
from itertools import count

from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.support import create_df, rows, settings
from tuneloom.operators import ranking, skew

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("Initial Plan")[0]


def test_row_number_is_ordered_for_groups_spanning_partitions(spark):
    rng = random.Random(1)
    data = [
        (rng.choice(["hot", "hot", "hot", "a", "b", None]), step)
        for step in range(2000)
    ]
    df = create_df(spark, "name STRING, step INT", data).repartition(5)
    with settings(spark, NO_COALESCING):
        ranked_df = ranking.with_row_number(df, ["name"], [desc("step")], "position")

    counters = defaultdict(lambda: count(1))
    assert dict(rows(ranked_df, "step", "position")) == {
        step: next(counters[name]) for name, step in reversed(data)
    }


def test_global_row_number_has_no_gaps(spark):
    with settings(spark, NO_COALESCING):
        ranked_df = ranking.with_row_number(
            spark.range(0, 3000, 3).repartition(4), [], ["id"], "position"
        )
    assert rows(ranked_df) == [(3 * index, index + 1) for index in range(1000)]


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = ranking.top_n_per_group(
        spark.range(5000).withColumn("odd", col("id") % 2), ["odd"], [desc("id")], 1000
    )
    assert "Partial" in get_final_plan(top_df, capsys).split("Exchange")[1]


def test_top_n_per_group_is_correct_above_window_group_limit(spark):
    df = spark.range(5000).withColumn("odd", col("id") % 2)
    top_df = ranking.top_n_per_group(df, ["odd"], ["id"], 1500, "rank")
    assert rows(top_df, "id", "rank") == [(i, i // 2 + 1) for i in range(3000)]


def test_join_top_rows_limits_each_list_to_requested_depth(spark):
    lists_df = create_df(
        spark, "list STRING, position INT, item INT", [("x", n, n) for n in range(1, 9)]
    )
    requests_df = create_df(
        spark,
        "reader STRING, list STRING, depth INT",
        [("a", "x", 3), ("b", "x", 4), ("c", "x", 99)],
    )
    joined_df = ranking.join_top_rows(
        requests_df, lists_df, ["list"], page_size=3, reader="reader"
    )
    assert rows(joined_df.groupBy("reader").agg(F.count("*"), F.max("item"))) == [
        ("a", 3, 3),
        ("b", 4, 4),
        ("c", 8, 8),
    ]


def test_replicated_join_spreads_hot_key_across_partitions(spark):
    readers_df = spark.range(9_000).selectExpr(
        "id AS reader", "if(id % 3 = 0, 1, 0) AS list"
    )
    lists_df = spark.range(30).selectExpr("int(id % 3) AS list", "id AS item")
    with settings(spark, NO_BROADCASTS | NO_COALESCING):
        joined_df = skew.join_replicated(readers_df, lists_df, ["list"], "reader")
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 90_000 / 4


def test_join_aggregates_allows_aqe_skew_join(spark, capsys):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, id) AS key"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCASTS | low_skew_thresholds):
        assert "skew=true" in get_final_plan(
            skew.join_aggregates(df, df.groupBy("key").count(), "key"), capsys
        )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    groups_df = spark.range(50).selectExpr("id AS group_id", "id DIV 1000 AS listener")
    songs_df = spark.range(400).selectExpr("id AS song", "id DIV 1000 AS listener")
    with settings(spark, NO_BROADCASTS | NO_COALESCING):
        joined_df = skew.join_salted(groups_df, songs_df, ["listener"], "song")
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 50 * 400
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_salted_join_does_not_broadcast_replicated_rows(spark, capsys):
    groups_df = spark.range(50).selectExpr("id AS group_id", "id % 5 AS listener")
    songs_df = spark.range(400).selectExpr("id AS song", "id % 5 AS listener")
    assert "Broadcast" not in get_final_plan(
        skew.join_salted(groups_df, songs_df, ["listener"], "song"), capsys
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_df(spark, "a STRING, b INT", [("x", None), ("x", 1), (None, None)])
    right_df = create_df(spark, "a STRING, b INT", [("x", None), (None, None)])
    assert rows(skew.join_null_safe(left_df, right_df, ["a", "b"], "left_anti")) == [
        ("x", 1)
    ]
