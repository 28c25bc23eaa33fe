"""Tests for keyed, graph and curve operators against brute-force reference implementations."""

import random
from itertools import groupby, product

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, desc

from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.plans import get_final_plan
from tillwatch.operators import graph, keyed
from tillwatch.operators.curves import compute_auc_metrics
from tillwatch.operators.timeline import MIN_SLICE_ROWS_CONF
from tillwatch.schemas import DOUBLE, BOOLEAN, LONG, schema
from tillwatch.sources.tables import create_local_dataframe

MEMBERSHIP_SCHEMA = schema(member=LONG, hub=LONG)
SCORED_SCHEMA = schema(probability=DOUBLE, is_fraud=BOOLEAN)


def test_first_per_key_partially_deduplicates_before_shuffle(spark):
    deduplicated_df = keyed.first_per_key(
        spark.range(1000).selectExpr("id", "id % 2 AS key"), ["key"], [desc("id")]
    )
    assert_same_rows(deduplicated_df, [{"id": 998, "key": 0}, {"id": 999, "key": 1}])
    assert "Partial" in get_final_plan(deduplicated_df).partition("Exchange")[2]


def test_lookup_join_uses_skew_join_when_too_large_to_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, -1, id) AS key"
    )
    joined_df = keyed.lookup_join(df, df.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(joined_df)
    assert joined_df.filter("key = -1 AND count = 45000").count() == 45_000


def test_semi_and_anti_joins_filter_by_key(spark):
    left_df = spark.range(4)
    right_df = spark.range(2, 6).union(spark.range(3, 4))
    assert_same_rows(keyed.semi_join(left_df, right_df, "id"), [{"id": 2}, {"id": 3}])
    assert_same_rows(keyed.anti_join(left_df, right_df, ["id"]), [{"id": 0}, {"id": 1}])


def test_deduplicate_within_batches_drops_duplicates_per_partition(spark):
    df = spark.range(0, 12, numPartitions=2).selectExpr(
        "id", "string(nullif(id % 3, 0)) AS key"
    )
    assert [
        row["id"] for row in collect_rows(keyed.deduplicate_within_batches(df, "key"))
    ] == [0, 1, 2, 6, 7, 8]


def random_memberships():
    rng = random.Random(3)
    large_hub_memberships = {(member, -1) for member in rng.sample(range(90), 30)}
    return sorted(
        {(rng.randrange(90), rng.randrange(90)) for _ in range(110)}
        | large_hub_memberships
    )


def hop_distances(memberships, start):
    """Return the hop count from start to each reachable member, using breadth-first search."""
    hops = {start: 0}
    while True:
        hubs = {hub for member, hub in memberships if member in hops}
        frontier = {member for member, hub in memberships if hub in hubs} - set(hops)
        if not frontier:
            return hops
        hops |= dict.fromkeys(frontier, max(hops.values()) + 1)


def test_connected_components(spark):
    memberships = random_memberships()
    roots = {
        member: min(hop_distances(memberships, member)) for member, _ in memberships
    }
    expected = [
        {"member": member, "root": root}
        for member, root in roots.items()
        if member != root
    ]
    assert_same_rows(
        graph.connected_components(
            create_local_dataframe(spark, memberships, MEMBERSHIP_SCHEMA)
        ),
        expected,
    )


def test_long_chain_forms_single_component(spark):
    chain = random.Random(5).sample(range(2000), 2000)
    memberships = [
        (member, i + offset) for i, member in enumerate(chain) for offset in (0, 1)
    ]
    components_df = graph.connected_components(
        create_local_dataframe(spark, memberships, MEMBERSHIP_SCHEMA)
    )
    assert_same_rows(
        components_df, [{"member": member, "root": 0} for member in range(1, 2000)]
    )


def test_nearest_sources(spark):
    memberships = random_memberships()
    sources = [3, 40, 77, 1000]
    paths = [
        (member, hops, source)
        for source in sources
        for member, hops in hop_distances(memberships, source).items()
    ]
    shortest_paths = [
        next(candidates)
        for _, candidates in groupby(sorted(paths), key=lambda path: path[0])
    ]
    nearest_df = graph.find_nearest_sources(
        create_local_dataframe(spark, memberships, MEMBERSHIP_SCHEMA),
        create_local_dataframe(spark, zip(sources), schema(member=LONG)),
    )
    assert sorted(map(tuple, nearest_df.collect())) == shortest_paths


def test_auc_metrics_match_pairwise_count_and_mllib(spark, configure):
    configure(MIN_SLICE_ROWS_CONF, 5)
    rng = random.Random(2)
    scores = [round(rng.random(), 2) for _ in range(300)]
    rows = [(score, rng.random() < score / 2) for score in scores]
    scored_df = create_local_dataframe(spark, rows, SCORED_SCHEMA)
    metrics = compute_auc_metrics(scored_df).first()

    pairs = list(
        product(
            *[
                [score for score, is_fraud in rows if is_fraud is label]
                for label in (True, False)
            ]
        )
    )
    assert metrics.auc_roc == pytest.approx(
        sum((pos > neg) + (pos == neg) / 2 for pos, neg in pairs) / len(pairs)
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", metricName="areaUnderPR", numBins=0
    )
    assert metrics.auc_pr == pytest.approx(
        evaluator.evaluate(scored_df.withColumn("label", col("is_fraud").cast("int")))
    )


def test_auc_metrics_are_null_without_both_classes(spark):
    fraud_only_df = create_local_dataframe(
        spark, [(0.2, True), (0.9, True)], SCORED_SCHEMA
    )
    assert_same_rows(
        compute_auc_metrics(fraud_only_df),
        [{"scored": 2, "frauds": 2, "auc_pr": None, "auc_roc": None}],
    )
