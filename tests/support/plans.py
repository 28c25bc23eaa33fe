"""Helpers for inspecting executed Spark plans and their metrics."""

from pyspark.sql import DataFrame


def get_final_plan(rows: DataFrame) -> str:
    """Execute a DataFrame and return the final physical plan chosen by adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_rows(rows: DataFrame) -> int:
    """Execute a DataFrame and count the rows read by its file scans. The plan must have no joins or aggregates."""
    rows.collect()
    scans = rows._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def rows_shuffled(rows: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        num_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return num_written + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    rows.collect()
    return count_shuffle_records(rows._jdf.queryExecution().executedPlan())
