"""Tests for tables, exports, replays, topics and the scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col

from tests.support.comparing import assert_same_rows, collect_rows, collect_column
from tests.support.plans import count_scanned_rows
from tests.support.rows import noon_plus
from tillwatch import schemas
from tillwatch.schemas import BINARY, DATE, TIMESTAMP, INT, LONG, STRING, schema
from tillwatch.sources import scratch, topics
from tillwatch.sources.exports import read_lines
from tillwatch.sources.replay import (
    BATCH_ROWS_PER_CORE_CONF,
    REPLAY_BATCHES_CONF,
    OrderedParquetLog,
    replay_as_stream,
)
from tillwatch.sources.tables import (
    BATCH_BYTES_PER_CORE_CONF,
    BatchPartitionedTable,
    SchemaMismatchError,
    Table,
    create_local_dataframe,
)
from tillwatch.streaming.runner import build_foreach_batch_writer, run, started

NOTES_SCHEMA = schema(id=LONG, note=STRING, day=DATE)
MONDAY = date(2026, 2, 16)
TUESDAY = date(2026, 2, 17)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "notes"), NOTES_SCHEMA, ["day"])


def create_notes_df(spark, *rows):
    return create_local_dataframe(spark, rows, NOTES_SCHEMA)


def read_notes(table):
    return sorted(row.note for row in table.read().collect())


def test_missing_table_error_includes_table_name(table):
    with pytest.raises(FileNotFoundError, match="notes"):
        table.read()
    assert table.read_or_empty().isEmpty()


def test_read_checked_rejects_schema_mismatch(spark, table):
    spark.range(1).selectExpr(
        "string(id) AS id", "current_date() AS day"
    ).write.parquet(table.path)
    with pytest.raises(
        SchemaMismatchError,
        match="id should be bigint but is string; note should be string but is missing",
    ):
        table.read_checked()


@pytest.mark.parametrize("storage", ["parquet", "orc"])
def test_overwrite_replaces_every_partition(spark, tmp_path, configure, storage):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table = Table(spark, str(tmp_path / "notes"), NOTES_SCHEMA, ["day"], storage)
    table.overwrite(create_notes_df(spark, (1, "old", MONDAY)))
    table.overwrite(create_notes_df(spark, (2, "new", TUESDAY)))
    assert read_notes(table) == ["new"]


def test_insert_skips_existing_keys_in_any_partition_without_rewriting_files(
    spark, table
):
    table.insert_new(create_notes_df(spark, (1, "first", MONDAY)), ["id"])
    original_files = set(table.read().inputFiles())
    table.insert_new(
        create_notes_df(spark, (1, "again", TUESDAY), (2, "second", TUESDAY)), ["id"]
    )
    assert read_notes(table) == ["first", "second"]
    assert original_files == {
        file for file in table.read().inputFiles() if str(MONDAY) in file
    }


def test_insert_with_narrow_by_prunes_other_partitions(spark, table):
    table.overwrite(
        create_notes_df(spark, (1, "monday", MONDAY), (2, "tuesday", TUESDAY))
    )
    # Corrupt the Monday partition so that any attempt to read it fails.
    next(Path(table.path, f"day={MONDAY}").glob("part-*")).write_bytes(b"not a table")
    table.insert_new(
        create_notes_df(spark, (2, "again", TUESDAY), (3, "new", TUESDAY)),
        ["id"],
        narrow_by=["day", "id"],
    )
    assert collect_column(table.read().filter(col("day") == TUESDAY), "note", "id") == [
        "tuesday",
        "new",
    ]


def test_upsert_updates_inserts_and_matches_null_keys(spark, table):
    table.overwrite(
        create_notes_df(
            spark, (1, "kept", MONDAY), (2, "old", MONDAY), (None, "old", MONDAY)
        )
    )
    table.upsert(
        create_notes_df(
            spark, (2, "moved", TUESDAY), (None, "null", MONDAY), (3, "added", MONDAY)
        ),
        ["id"],
    )
    assert read_notes(table) == ["added", "kept", "moved", "null"]


def test_upsert_interrupted_during_copy_is_recovered_exactly_once(
    spark, table, monkeypatch
):
    table.overwrite(create_notes_df(spark, (1, "kept", MONDAY)))
    original_overwrite = Table.overwrite

    def truncate_then_fail(target, df):
        if target != table:
            return original_overwrite(target, df)
        df.limit(0).write.parquet(table.path, mode="overwrite", partitionBy="day")
        raise OSError("lost the cluster")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Table, "overwrite", truncate_then_fail)
        table.upsert(create_notes_df(spark, (2, "added", MONDAY)), ["id"])
    table.finish_upsert()
    assert read_notes(table) == ["added", "kept"]

    table.overwrite(create_notes_df(spark, (3, "rebuilt", MONDAY)))
    table.finish_upsert()
    assert read_notes(table) == ["rebuilt"]


def test_rewriting_batch_overwrites_its_partition(spark, tmp_path):
    batch_table = BatchPartitionedTable(spark, str(tmp_path / "batches"), NOTES_SCHEMA)
    for batch_id, note in [(0, "first"), (1, "half done"), (1, "second")]:
        batch_table.put(create_notes_df(spark, (1, note, MONDAY)), batch_id)
    assert collect_column(batch_table.read_with_batch_ids(), "note", "batch_id") == [
        "first",
        "second",
    ]
    assert batch_table.has(1) and not batch_table.has(2)


@pytest.mark.parametrize("split_bytes", [97, 1_000_000])
def test_line_numbers_are_independent_of_file_splits(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    files = {
        "a.json": [f"a{i}" * (i % 7) for i in range(200)],
        "b b.json": ["one\rline", "ñ"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    numbered_lines = [
        (line_no, text)
        for lines in files.values()
        for line_no, text in enumerate(lines, start=1)
    ]
    expected = [
        {"sequence": sequence, "line_no": line_no, "line_text": text}
        for sequence, (line_no, text) in enumerate(numbered_lines, start=1)
    ]
    assert_same_rows(
        read_lines(spark, str(tmp_path)).select("sequence", "line_no", "line_text"),
        expected,
    )


def make_collecting_writer(stream_df, checkpoint_dir, batches):
    """Return a stream writer that appends each micro-batch's sorted IDs to `batches`."""
    return build_foreach_batch_writer(
        stream_df,
        str(checkpoint_dir),
        lambda batch_df, _: batches.append(collect_column(batch_df, "id", "id")),
    )


def test_replay_delivers_all_rows_in_ordered_batches(spark, tmp_path, configure):
    configure(REPLAY_BATCHES_CONF, 4)
    run(
        make_collecting_writer(
            replay_as_stream(spark.range(5000).repartition(3), ["id"]),
            tmp_path,
            batches := [],
        )
    )
    assert len(batches) == 4
    assert sum(batches, []) == list(range(5000))


def test_replay_batch_count_scales_with_input_and_batch_size_stays_bounded(
    spark, tmp_path, configure
):
    configure(BATCH_ROWS_PER_CORE_CONF, 50)
    max_batch_rows = 50 * spark.sparkContext.defaultParallelism
    batch_counts = []
    for size in (3 * max_batch_rows, 12 * max_batch_rows):
        run(
            make_collecting_writer(
                replay_as_stream(spark.range(size), ["id"]),
                tmp_path / str(size),
                batches := [],
            )
        )
        assert (
            sum(batches, []) == list(range(size))
            and max(map(len, batches)) <= max_batch_rows
        )
        batch_counts.append(len(batches))
    assert batch_counts[1] > 2 * batch_counts[0]


def test_appends_are_streamed_in_order_exactly_once_across_restart(spark, tmp_path):
    parquet_log = OrderedParquetLog(
        spark, str(tmp_path / "with space"), schema(id=LONG)
    )
    batches = []
    parquet_log.create()
    for append_indices in (range(7), range(7, 12)):
        with started(
            make_collecting_writer(
                parquet_log.stream(5), tmp_path / "checkpoint", batches
            ),
            follow=True,
        ) as (query,):
            for i in append_indices:
                parquet_log.append(
                    spark.range(100 * i, 100 * i + 100), ["id"], batches=1
                )
            query.processAllAvailable()
    assert (
        sum(batches, [])
        == collect_column(parquet_log.read(), "id", "id")
        == list(range(1200))
    )


def test_files_without_a_manifest_are_not_read(spark, tmp_path):
    parquet_log = OrderedParquetLog(spark, str(tmp_path), schema(id=LONG))
    parquet_log.append(spark.range(3), ["id"])
    spark.range(3, 6).write.parquet(f"{parquet_log.path}/append_id=unfinished")
    assert collect_column(parquet_log.read(), "id", "id") == [0, 1, 2]


def test_table_stream_limits_bytes_per_batch(spark, table, tmp_path, configure):
    configure(BATCH_BYTES_PER_CORE_CONF, 1)
    table.overwrite(create_notes_df(spark, (1, "one", MONDAY), (2, "two", TUESDAY)))
    run(make_collecting_writer(table.stream(), tmp_path / "checkpoint", batches := []))
    assert sorted(batches) == [[1], [2]]


def test_small_key_lookup_avoids_full_table_scan(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = Table(spark, str(tmp_path), schema(id=LONG), lookup_key="id")
    table.append(spark.range(40_000))
    spark.range(-1, 0).write.parquet(table.path, mode="append")
    candidates_df = table.read_near(spark.range(-1, 2))
    assert {-1, 0, 1} <= set(
        collect_column(candidates_df, "id", "id")
    ) and count_scanned_rows(candidates_df.alias("again")) < 20_000
    table.insert_new(spark.range(-2, 50_000), ["id"])
    assert collect_column(table.read(), "id", "id") == list(range(-2, 50_000))


def test_overwrite_partition_with_empty_df_clears_only_that_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path), schema(id=LONG, kind=STRING), ["kind"])
    table.overwrite(
        spark.range(4).selectExpr("id", "if(id < 2, 'low', 'high') AS kind")
    )
    table.overwrite_partition("low", table.partition("high").filter("id < 0"))
    assert collect_column(table.read(), "kind", "id") == ["high", "high"]


def test_scratch_tables_use_checkpoint_dir_and_temporary_ones_are_deleted(spark):
    def get_first_input_file(df):
        return Path(urlsplit(df.inputFiles()[0]).path)

    existing_file = get_first_input_file(scratch.materialize(spark.range(1)))
    with scratch.short_lived():
        temporary_file = get_first_input_file(scratch.materialize(spark.range(1)))
        retained_file = get_first_input_file(
            scratch.materialize(spark.range(1), lasting=True)
        )
    assert existing_file.is_relative_to(spark.conf.get(scratch.CHECKPOINT_DIR_CONF))
    assert (
        existing_file.exists()
        and retained_file.exists()
        and not temporary_file.exists()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_open_topic_resolves_uri_to_kafka_or_folder_topic(spark):
    kafka_topic = topics.open_topic(
        spark, "kafka://one.example:9092,two.example:9092/payments.raw"
    )
    assert kafka_topic == topics.KafkaTopic(
        spark, "one.example:9092,two.example:9092", "payments.raw", 2000
    )
    assert kafka_topic.consumer_options["startingOffsets"] == "earliest"
    assert {
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }.items() <= kafka_topic.producer_options.items()
    assert topics.open_topic(spark, "hdfs:///topics/raw", 3) == topics.FolderTopic(
        spark, "hdfs:///topics/raw", 3
    )


def test_from_kafka_records_assigns_unique_increasing_message_ids(spark):
    record_schema = schema(
        key=BINARY, value=BINARY, partition=INT, offset=LONG, timestamp=TIMESTAMP
    )
    records = [
        (b"M1", b"body", partition, offset, noon_plus())
        for offset in (0, 1, 2**40)
        for partition in (0, 5)
    ]
    messages_df = topics.from_kafka_records(
        create_local_dataframe(spark, records, record_schema)
    )
    ids = [row["message_id"] for row in collect_rows(messages_df)]
    assert messages_df.schema.simpleString() == schemas.MESSAGES.simpleString()
    assert ids == sorted(set(ids))


def test_to_kafka_records_preserves_per_key_order_and_provenance(spark):
    message_schema = schema(
        schemas.LINE_PROVENANCE, sequence=LONG, message_key=BINARY, message_value=BINARY
    )
    messages = [('a "b".json', i, -i, i, b"M1", b"body") for i in (3, 1, 2)]
    records_df = topics.to_kafka_records(
        create_local_dataframe(spark, messages, message_schema)
    )
    assert records_df.columns == ["key", "value", "headers"]
    expected = [
        {"source_file": 'a "b".json', "line_no": i, "line_hash": -i} for i in (1, 2, 3)
    ]
    assert_same_rows(topics.extract_kafka_origins(records_df), expected, ordered=True)
