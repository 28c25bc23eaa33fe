"""Test sampling of labelled examples."""

from tests.llm.corpus import create_documents_df, collect_sorted_tuples
from tests.support.plans import get_final_plan
from tillwatch.llm.frames import join_labels

ROWS = [(doc_id, f"text {doc_id}") for doc_id in range(200)]


def create_labels_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id AS doc_id", "nullif(id % 3, 2) AS toxic"
    )


def test_unmatched_labels_do_not_count_toward_sample_limit(spark):
    examples_df = join_labels(
        create_documents_df(spark, ROWS),
        create_labels_df(spark, 10_000),
        "toxic",
        len(ROWS),
    )
    assert dict(collect_sorted_tuples(examples_df, "doc_id", "label")) == {
        n: n % 3 == 1 for n, _ in ROWS if n % 3 != 2
    }


def test_sample_is_bounded_and_independent_of_partitioning(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    first_df, second_df = (
        join_labels(
            create_documents_df(spark, ROWS, num_partitions),
            create_labels_df(spark, 200),
            "toxic",
            40,
        )
        for num_partitions in (1, 5)
    )
    sampled_rows = collect_sorted_tuples(first_df, "doc_id", "text", "label")
    assert 25 <= len(sampled_rows) <= 40 and sampled_rows == collect_sorted_tuples(
        second_df, "doc_id", "text", "label"
    )
    assert "BroadcastHashJoin" in get_final_plan(second_df)
