"""CLI commands, listed in pipeline order."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc

from tillwatch import schemas
from tillwatch.events import CURRENT_VERSION, SPANISH_FIELD_ALIASES, avro_schema
from tillwatch.functions.clock import utc_day_start
from tillwatch.jobs import (
    compaction,
    end_to_end,
    gold,
    ingestion,
    live,
    reporting,
    silver,
    training,
)
from tillwatch.models.classifier import STANDARD, Recipe, labelled_features
from tillwatch.models.registry import ModelRegistry
from tillwatch.plans import messages
from tillwatch.plans.silver import deduplicate_arrivals
from tillwatch.queries import get_query_registry
from tillwatch.sources.lakehouse import Lakehouse, get_bronze_table
from tillwatch.sources.tables import Table
from tillwatch.sources.topics import open_topic
from tillwatch.streaming import layers
from tillwatch.streaming.runner import run
from tillwatch.streaming.scoring import saved_model

KeyValuePairs = Sequence[tuple[str, str]] | None
Command = Callable[..., int | None]

COMMANDS: dict[str, Command] = {}


def _command(function: Command) -> Command:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def create(
    spark: SparkSession,
    lakehouse: str,
    arrivals: str,
    merchants: str,
    format: str = "parquet",
) -> None:
    """Register the three layers in the catalog and load any missing records into bronze and silver."""
    lake = Lakehouse(spark, lakehouse, format)
    merchants_table = Table(spark, merchants, schemas.MERCHANTS)
    silver.create_and_load(
        lake,
        _arrivals_table(spark, arrivals).read_checked(),
        merchants_table.read_checked(),
    )
    lake.inventory().show(truncate=False)


@_command
def print_schema(spark: SparkSession, schema_id: int = CURRENT_VERSION) -> None:
    """Print the event's Avro schema, for a schema registry or for other consumers of the topic."""
    print(avro_schema(schema_id))


@_command
def publish(
    spark: SparkSession,
    exports: str,
    topic: str,
    quarantine: str,
    spanish: bool = False,
    spelling: KeyValuePairs = None,
) -> None:
    """Publish each valid line of the JSON exports to the topic once, and quarantine invalid lines."""
    quarantine_table = Table(spark, quarantine, schemas.REJECTED_LINES)
    ingestion.publish_exports(
        exports,
        open_topic(spark, topic),
        quarantine_table,
        _build_field_aliases(spanish, spelling),
    )


@_command
def load_history(
    spark: SparkSession,
    exports: str,
    lakehouse: str,
    spanish: bool = False,
    spelling: KeyValuePairs = None,
    format: str = "parquet",
) -> None:
    """Backfill bronze directly from JSON exports, loading each valid line once."""
    ingestion.load_exports(
        exports,
        Lakehouse(spark, lakehouse, format),
        _build_field_aliases(spanish, spelling),
    )


@_command
def ingest(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    quarantine: str,
    batch_limit: int | None = None,
    drain: bool = False,
    format: str = "parquet",
) -> None:
    """Stream the topic into a bronze table, resuming from the checkpoint."""
    bronze = get_bronze_table(spark, table, format)
    quarantine_table = Table(
        spark, quarantine, schemas.REJECTED_MESSAGES, ["status"], format
    )
    stream_df = open_topic(spark, topic, batch_limit).stream()
    run(
        layers.build_bronze_writer(stream_df, bronze, quarantine_table, checkpoint),
        follow=not drain,
    )


@_command
def compact(
    spark: SparkSession,
    table: str,
    target_mb: int = compaction.TARGET_BYTES >> 20,
    format: str = "parquet",
) -> None:
    """Compact small files in each date partition of a bronze table. Run only while no stream is writing to it."""
    bronze = get_bronze_table(spark, table, format)
    compaction.compact(bronze, target_mb << 20)
    compaction.files_per_date(bronze).orderBy(desc("event_date")).show()


@_command
def monitor(
    spark: SparkSession,
    topic: str,
    lakehouse: str,
    batch_limit: int | None = None,
    echo_rows: int = 20,
    drain: bool = False,
    format: str = "parquet",
) -> None:
    """Stream the topic into bronze and the live 5-minute customer windows until either stream terminates."""
    stream_df = open_topic(spark, topic, batch_limit).stream()
    ingestion.ingest_and_monitor(
        stream_df, Lakehouse(spark, lakehouse, format), not drain, echo_rows
    )


@_command
def build_silver(
    spark: SparkSession,
    lakehouse: str,
    arrivals: str | None = None,
    format: str = "parquet",
) -> None:
    """Rebuild silver and its quarantine table from an arrivals table (default: bronze)."""
    lake = Lakehouse(spark, lakehouse, format)
    source = _arrivals_or_bronze(lake, arrivals)
    silver.rebuild(lake, source)
    silver.rebuild_quarantine(lake, source)


@_command
def merge_silver(
    spark: SparkSession,
    lakehouse: str,
    arrivals: str,
    load_no: int,
    format: str = "parquet",
) -> None:
    """Merge one load of arrivals into silver, inserting only new transactions."""
    silver.merge_load(
        Lakehouse(spark, lakehouse, format),
        _arrivals_table(spark, arrivals).read_checked(),
        load_no,
    )


@_command
def follow_silver(
    spark: SparkSession, lakehouse: str, drain: bool = False, format: str = "parquet"
) -> None:
    """Stream new bronze files into silver. Compacting bronze causes no duplicates or data loss."""
    lake = Lakehouse(spark, lakehouse, format)
    silver.follow_bronze(
        lake, lake.bronze_by_origin.stream(ignoreMissingFiles=True), follow=not drain
    )


@_command
def replay_silver(
    spark: SparkSession, topic: str, lakehouse: str, format: str = "parquet"
) -> None:
    """Rebuild silver by replaying all messages retained in the topic."""
    silver.rebuild_from_topic(
        Lakehouse(spark, lakehouse, format), open_topic(spark, topic).read()
    )


@_command
def merge_merchants(
    spark: SparkSession,
    lakehouse: str,
    arrivals: str | None = None,
    format: str = "parquet",
) -> None:
    """Upsert silver merchants from the transactions in an arrivals table (default: bronze)."""
    lake = Lakehouse(spark, lakehouse, format)
    changes_df = silver.upsert_merchants(
        lake, deduplicate_arrivals(_arrivals_or_bronze(lake, arrivals).read_checked())
    )
    changes_df.groupBy("change_kind").count().show()


@_command
def build_gold(
    spark: SparkSession,
    lakehouse: str,
    score_log: str,
    arrivals: str | None = None,
    report_date: date | None = None,
    format: str = "parquet",
) -> None:
    """Rebuild the gold features, alerts and daily KPIs from an arrivals table (default: bronze)."""
    lake = Lakehouse(spark, lakehouse, format)
    score_log_table = Table(spark, score_log, schemas.SCORE_LOG)
    gold.build(
        lake,
        _arrivals_or_bronze(lake, arrivals),
        score_log_table,
        report_date or _today(),
    )
    gold.summary(lake).show()


@_command
def build_features(
    spark: SparkSession,
    lakehouse: str,
    arrivals: str | None = None,
    format: str = "parquet",
) -> None:
    """Rebuild only the gold features from an arrivals table (default: bronze). No scores are required."""
    lake = Lakehouse(spark, lakehouse, format)
    gold.write_features(
        lake, deduplicate_arrivals(_arrivals_or_bronze(lake, arrivals).read_checked())
    )


@_command
def refresh_features(
    spark: SparkSession,
    lakehouse: str,
    since: date,
    arrivals: str | None = None,
    format: str = "parquet",
) -> None:
    """Upsert the gold features affected by new arrivals."""
    lake = Lakehouse(spark, lakehouse, format)
    arrivals_df = _arrivals_or_bronze(lake, arrivals).read_checked()
    changes_df = gold.refresh_features(
        lake, arrivals_df.where(col("arrived_at") >= utc_day_start(since))
    )
    changes_df.groupBy("change_kind").count().show()


@_command
def train(
    spark: SparkSession,
    arrivals: str,
    model: str,
    max_depth: int = STANDARD.max_depth,
    trees: int = STANDARD.rounds,
) -> None:
    """Train and evaluate the classifier on an 80/20 split, then save it, overwriting any existing model."""
    _, metrics = training.train(
        _load_labelled_features(spark, arrivals), model, Recipe(max_depth, trees)
    )
    print(metrics)


@_command
def tune(
    spark: SparkSession, arrivals: str, model: str, validation_start: date
) -> None:
    """Tune the depth and number of trees on an out-of-time validation set, and save the best model."""
    training.tune(
        _load_labelled_features(spark, arrivals), validation_start, model
    ).show()


@_command
def backtest(
    spark: SparkSession,
    arrivals: str,
    registry: str,
    weeks: Sequence[date],
    max_depth: int = STANDARD.max_depth,
    trees: int = STANDARD.rounds,
) -> None:
    """Run a walk-forward backtest: for each week, train a model version on all prior data and evaluate on that week."""
    training.backtest(
        _load_labelled_features(spark, arrivals),
        weeks,
        ModelRegistry(spark, registry),
        Recipe(max_depth, trees),
    )


@_command
def retrain(
    spark: SparkSession,
    arrivals: str,
    registry: str,
    version: str,
    validation_start: date,
    max_depth: int = STANDARD.max_depth,
    trees: int = STANDARD.rounds,
) -> None:
    """Train a challenger and promote it if it beats the live model in validation; a running scorer then switches to it."""
    model_registry = ModelRegistry(spark, registry)
    hyperparams = Recipe(max_depth, trees)
    training.challenge(
        model_registry,
        _load_labelled_features(spark, arrivals),
        validation_start,
        version,
        hyperparams,
    )
    print(f"The live version is {model_registry.live_version()}.")


@_command
def score_history(
    spark: SparkSession,
    arrivals: str,
    model: str,
    lakehouse: str,
    report_date: date | None = None,
    format: str = "parquet",
) -> None:
    """Score all transactions with a saved model and overwrite the gold alerts and daily KPIs."""
    lake = Lakehouse(spark, lakehouse, format)
    training.score_history(
        lake, _load_labelled_features(spark, arrivals), model, report_date or _today()
    )


@_command
def score_live(
    spark: SparkSession,
    topic: str,
    arrivals: str,
    model: str,
    lakehouse: str,
    batch_limit: int | None = None,
    drain: bool = False,
    format: str = "parquet",
) -> None:
    """Score streaming events from the topic and add the alerts to gold for reporting.

    The arrivals table provides the history that predates the topic. If the model directory is a
    registry, each batch is scored by the version that is live at the time.
    """
    model_registry = ModelRegistry(spark, model)
    model_provider = (
        model_registry.live
        if model_registry.live_version()
        else saved_model(spark, model)
    )
    history_df = deduplicate_arrivals(_arrivals_table(spark, arrivals).read_checked())
    stream_df = open_topic(spark, topic, batch_limit).stream()
    live.score(
        Lakehouse(spark, lakehouse, format),
        stream_df,
        history_df,
        model_provider,
        not drain,
    )


@_command
def check_skew(spark: SparkSession, arrivals: str, lakehouse: str) -> None:
    """Show training-serving skew: how often each feature differs between live scoring and batch for the same events."""
    skew_df = live.feature_skew(
        Lakehouse(spark, lakehouse),
        deduplicate_arrivals(_arrivals_table(spark, arrivals).read_checked()),
    )
    skew_df.groupBy("feature_name").agg(
        count("*").alias("events"), count_if("differs").alias("differing")
    ).show()


@_command
def watch_travel(
    spark: SparkSession,
    topic: str,
    lakehouse: str,
    batch_limit: int | None = None,
    drain: bool = False,
) -> None:
    """Raise impossible-travel alerts for the topic's events as they arrive."""
    live.watch_travel(
        Lakehouse(spark, lakehouse),
        _stream_topic_events(spark, topic, batch_limit),
        follow=not drain,
    )


@_command
def close_windows(
    spark: SparkSession,
    topic: str,
    lakehouse: str,
    batch_limit: int | None = None,
    drain: bool = False,
) -> None:
    """Aggregate the topic into 5-minute windows per customer and append each window once, when it closes."""
    live.close_windows(
        Lakehouse(spark, lakehouse),
        _stream_topic_events(spark, topic, batch_limit),
        follow=not drain,
    )


@_command
def join_windows(
    spark: SparkSession,
    topic: str,
    lakehouse: str,
    batch_limit: int | None = None,
    drain: bool = False,
) -> None:
    """Join each topic event to its 5-minute window aggregates and append the results as the windows close."""
    live.join_windows(
        Lakehouse(spark, lakehouse),
        _stream_topic_events(spark, topic, batch_limit),
        follow=not drain,
    )


@_command
def filter_resends(
    spark: SparkSession,
    topic: str,
    lakehouse: str,
    batch_limit: int | None = None,
    drain: bool = False,
) -> None:
    """Append the topic's events, dropping duplicates resent within ten minutes."""
    live.filter_resends(
        Lakehouse(spark, lakehouse),
        _stream_topic_events(spark, topic, batch_limit),
        follow=not drain,
    )


@_command
def keep_dashboard(
    spark: SparkSession, lakehouse: str, drain: bool = False, format: str = "parquet"
) -> None:
    """Keep daily totals per merchant category in sync with silver across appends and rebuilds."""
    live.follow_silver_dashboard(Lakehouse(spark, lakehouse, format), follow=not drain)


@_command
def report(
    spark: SparkSession,
    lakehouse: str,
    report_date: date | None = None,
    sql: str | None = None,
    format: str = "parquet",
) -> int:
    """Run the business reports and preview each one. Exit with status 1 if any report fails to run."""
    results = reporting.run_reports(
        Lakehouse(spark, lakehouse, format), report_date or _today(), sql
    )
    _print_reports(results)
    return int(any(result.error for result in results))


@_command
def run_all(
    spark: SparkSession,
    exports: str,
    topic: str,
    lakehouse: str,
    report_date: date | None = None,
    spanish: bool = False,
    spelling: KeyValuePairs = None,
    max_depth: int = STANDARD.max_depth,
    trees: int = STANDARD.rounds,
    format: str = "parquet",
) -> None:
    """Run the full pipeline on JSON exports: topic, bronze, silver, features, model and reports. Rerun to resume."""
    lake = Lakehouse(spark, lakehouse, format)
    hyperparams = Recipe(max_depth, trees)
    as_of_date = report_date or _today()
    field_aliases = _build_field_aliases(spanish, spelling)
    _print_reports(
        end_to_end.run_all(
            exports,
            open_topic(spark, topic),
            lake,
            as_of_date,
            hyperparams,
            field_aliases,
        )
    )
    end_to_end.reconcile(lake).orderBy(desc("event_date")).show()


@_command
def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a registered query against a data directory."""
    result_df = get_query_registry()[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def _arrivals_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, schemas.ARRIVALS)


def _arrivals_or_bronze(lakehouse: Lakehouse, path: str | None) -> Table:
    return _arrivals_table(lakehouse.spark, path) if path else lakehouse.bronze


def _stream_topic_events(
    spark: SparkSession, topic: str, batch_limit: int | None
) -> DataFrame:
    return messages.arrivals(
        messages.decode(open_topic(spark, topic, batch_limit).stream())
    )


def _load_labelled_features(spark: SparkSession, arrivals: str) -> DataFrame:
    return labelled_features(
        deduplicate_arrivals(_arrivals_table(spark, arrivals).read_checked())
    )


def _build_field_aliases(spanish: bool, spelling: KeyValuePairs) -> dict[str, str]:
    return (SPANISH_FIELD_ALIASES if spanish else {}) | dict(spelling or ())


def _today() -> date:
    return datetime.now(timezone.utc).date()


def _print_reports(results: Sequence[reporting.Outcome]) -> None:
    for result in results:
        status = f"skipped: {result.error}" if result.error else f"{result.rows} rows"
        print(f"\n{result.number}. {result.name} ({status})")
        if result.preview:
            print(pd.DataFrame(result.preview, dtype=object).to_string(index=False))
