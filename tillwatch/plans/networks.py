"""Graph analysis of customers linked by shared cards, devices and merchants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from tillwatch.operators.graph import connected_components, find_nearest_sources
from tillwatch.operators.keyed import lookup_join
from tillwatch.sources.scratch import materialize

# Risk propagation: the fraction of a node's risk that it propagates, and the number of steps (must be even).
DAMPING = 0.85
PROPAGATION_STEPS = 10


def find_linked_groups(transactions: DataFrame) -> DataFrame:
    """Return each customer's connected component, keyed by its smallest member ID, with its size and fraud count."""
    memberships, customers = _memberships_and_customers(transactions)
    assignments = customers.join(
        connected_components(memberships), "member", "left"
    ).select(
        col("member").alias("customer_id"),
        coalesce("root", "member").alias("group_id"),
        "frauds",
    )
    group_stats = assignments.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("frauds").alias("group_frauds")
    )
    return lookup_join(assignments, group_stats, "group_id").select(
        "customer_id", *group_stats.columns
    )


def distance_to_fraud(transactions: DataFrame) -> DataFrame:
    """Return each customer's hop count to the nearest defrauded customer, omitting those with no path to one."""
    memberships, customers = _memberships_and_customers(transactions)
    nearest = find_nearest_sources(memberships, customers.filter("frauds > 0"))
    return nearest.withColumnsRenamed(
        {"member": "customer_id", "source": "nearest_source"}
    )


def _memberships_and_customers(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges from customers to cards and devices, and fraud counts per customer, in a single scan."""
    usage = materialize(
        transactions.groupBy(
            col("customer_id").alias("member"), "card_hash", "device_id"
        ).agg(count_if("is_fraud").alias("frauds"))
    )
    # Prefix with the column name so identical card and device IDs do not collide.
    hub_ids = [
        when(col(name) != "", concat(lit(f"{name}:"), name))
        for name in ("card_hash", "device_id")
    ]
    memberships = (
        usage.select("member", explode(array(*hub_ids)).alias("hub"))
        .filter("hub IS NOT NULL")
        .distinct()
    )
    return memberships, usage.groupBy("member").agg(F.sum("frauds").alias("frauds"))


def propagate_risk(transactions: DataFrame) -> DataFrame:
    """Run personalized PageRank from defrauded customers on the customer-merchant graph, weighted by transaction count.

    All nodes update synchronously, but the graph is bipartite. One join can therefore propagate two
    consecutive iterations (``risk`` and ``next_risk``) from one side to the other, reading the edges
    in one direction where updating all nodes would read them in both.
    """
    edges = _weighted_edges(transactions)
    customers = edges.groupBy("customer_id").agg(
        F.max("base").alias("risk"), ((1 - DAMPING) * F.max("base")).alias("next_risk")
    )
    for _ in range(PROPAGATION_STEPS // 2):
        merchants = materialize(
            _propagate_step(edges, customers, "customer", "merchant")
        )
        customers = _propagate_step(edges, merchants, "merchant", "customer")
    return customers.selectExpr(
        "'customer' AS node_kind", "customer_id AS node_id", "risk"
    ).unionByName(
        merchants.selectExpr(
            "'merchant' AS node_kind", "merchant_id AS node_id", "next_risk AS risk"
        )
    )


def _weighted_edges(transactions: DataFrame) -> DataFrame:
    """Build customer-merchant edges with weights normalized per endpoint and the customer's base risk."""
    edges = materialize(
        transactions.groupBy("customer_id", "merchant_id").agg(
            count("*").alias("weight"), bool_or("is_fraud").alias("has_fraud")
        )
    )
    customers = edges.groupBy("customer_id").agg(
        F.sum("weight").alias("customer_weight"),
        bool_or("has_fraud").alias("defrauded"),
    )
    merchants = edges.groupBy("merchant_id").agg(
        F.sum("weight").alias("merchant_weight")
    )
    defrauded_count = (
        edges.filter("has_fraud").agg(count_distinct("customer_id")).scalar()
    )
    return materialize(
        lookup_join(
            lookup_join(edges, customers, "customer_id"), merchants, "merchant_id"
        ).select(
            "customer_id",
            "merchant_id",
            (col("weight") / col("customer_weight")).alias("customer_share"),
            (col("weight") / col("merchant_weight")).alias("merchant_share"),
            when(col("defrauded"), try_divide(lit(1), defrauded_count))
            .otherwise(0.0)
            .alias("base"),
        )
    )


def _propagate_step(
    edges: DataFrame, src_nodes: DataFrame, src_kind: str, dst_kind: str
) -> DataFrame:
    """Propagate ``risk`` and ``next_risk`` one step from the source nodes to the destination nodes."""
    base_risk = F.max("base") if dst_kind == "customer" else lit(0.0)

    def aggregate_risk(risk_column: str) -> Column:
        return (
            (1 - DAMPING) * base_risk
            + DAMPING * F.sum(col(risk_column) * col(f"{src_kind}_share"))
        ).alias(risk_column)

    contributions = lookup_join(edges, src_nodes, f"{src_kind}_id", "inner")
    return contributions.groupBy(f"{dst_kind}_id").agg(
        aggregate_risk("risk"), aggregate_risk("next_risk")
    )
