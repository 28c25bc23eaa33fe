"""Isotonic regression of proportions for many groups at once; MLlib's estimator fits one group per job."""

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.schemas import DOUBLE, schema


def with_isotonic_fit(
    counts_df: DataFrame, group_col: str, order: str, part: str, whole: str
) -> DataFrame:
    """Add ``share``, the closest fit to ``part / whole`` that is non-decreasing in ``order``.

    Uses the pool adjacent violators algorithm (PAVA). Each group is fitted in a single task, so
    ``counts_df`` must be aggregated to a bounded number of rows per group.
    """

    def fit_group(table: pa.Table) -> pa.Table:
        table, pools = table.sort_by(order), []
        for positives, total in zip(table[part].to_pylist(), table[whole].to_pylist()):
            size = 1
            while pools and pools[-1][0] * total > positives * pools[-1][1]:
                prev_positives, prev_total, prev_size = pools.pop()
                positives, total, size = (
                    positives + prev_positives,
                    total + prev_total,
                    size + prev_size,
                )
            pools.append((positives, total, size))
        fitted_values = [
            positives / total for positives, total, size in pools for _ in range(size)
        ]
        return table.append_column("share", pa.array(fitted_values, pa.float64()))

    return counts_df.groupBy(group_col).applyInArrow(
        fit_group, schema(counts_df.schema, share=DOUBLE)
    )
