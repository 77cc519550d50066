"""Tests for tables, table stores, text dump ingestion and CSV exports."""

import math
from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from tests.comparing import assert_same_rows, collect_rows
from tests.odd_tables import IDS, EDGE_CASE_LINES
from tests.rows import (
    MIDNIGHT,
    at,
    make_arrivals,
    frame,
    make_ramp_readings,
    make_summary,
)
from tierfold import Tables, as_readings, parse_time, rollup_readings, run_pass
from tierfold.plans.ingest import (
    compact_with_text_times,
    merge_feed_into_store,
    stage_lines,
    summarise_dumps,
)
from tierfold.plans.summary_table import append_to_table, upsert_into_copy
from tierfold.queries.targets import reopen_store
from tierfold.schemas import (
    ARRIVALS_SCHEMA,
    READING_COLUMNS,
    READING_LINES_SCHEMA,
    SUMMARIES_SCHEMA,
    SUMMARY_COLUMNS,
)
from tierfold.sources.csv_export import format_for_export, read_export, write_export
from tierfold.sources.store import RETAINED_VERSIONS, COMPACTION_FOLDER_COUNT
from tierfold.sources.tables import write_table
from tierfold.workspace import new_folder_path


def test_failed_transaction_leaves_all_tables_unchanged(spark, store):
    store.begin().append("log", spark.range(1)).replace("state", spark.range(2)).commit(
        step=1
    )
    failing_df = spark.range(1).selectExpr("bigint(raise_error('disk full')) AS id")
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        store.begin().append("log", spark.range(5)).replace("state", failing_df).commit(
            step=2
        )
    for view in (store, reopen_store(store)):
        assert (
            view.read("log").count(),
            view.read("state").count(),
            view.progress,
        ) == (1, 2, {"step": 1})


def test_replacing_one_partition_leaves_others_unchanged(spark, store):
    store.begin().append("numbers", spark.range(2), "low").append(
        "numbers", spark.range(10, 12), "high"
    ).commit()
    store.begin().replace("numbers", spark.range(5, 6), "low").commit()
    assert_same_rows(store.read("numbers"), [(5,), (10,), (11,)])
    assert store.read("numbers", ["unknown"]).isEmpty()
    with pytest.raises(ValueError, match="no table"):
        store.read("letters")


def test_writer_deletes_only_its_own_obsolete_folders(spark, store):
    store.begin().replace("state", spark.range(1)).commit()
    writer = reopen_store(store)
    for step in range(RETAINED_VERSIONS + 3):
        writer.begin().replace("state", spark.range(step)).append(
            "log", spark.range(1)
        ).commit()
    assert len(writer.folder.names("state/all")) == 1 + RETAINED_VERSIONS
    assert writer.read("log").count() == RETAINED_VERSIONS + 3

    writer.consolidate(["log"])
    assert writer.read("log").count() == RETAINED_VERSIONS + 3
    assert len({Path(name).parent for name in writer.read("log").inputFiles()}) == 1


def test_store_footprint_stays_bounded_over_many_commits(spark, store):
    def measure_footprint():
        commits = store.folder.names("_commits")
        folders = store.folder.names("log/all") + store.folder.names("state/all")
        return len(commits), len(folders), store.folder.size(f"_commits/{max(commits)}")

    footprints = []
    for step in range(200):
        df = spark.range(step, step + 1, numPartitions=1)
        store.begin().append("log", df).replace("state", df).commit()
        footprints.append(measure_footprint())
    commits, folders, commit_bytes = map(max, zip(*footprints, strict=True))
    assert (
        commits == RETAINED_VERSIONS
        and folders <= 2 * RETAINED_VERSIONS + 3 * COMPACTION_FOLDER_COUNT
        and commit_bytes < 2_000
    )
    assert_same_rows(reopen_store(store).read("log"), [(step,) for step in range(200)])


def test_split_write_evaluates_rows_once_and_compacts_appended_partition(spark, store):
    evaluation_count = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize([(1,), (2,), (3,)], 1).map(
        lambda row: evaluation_count.add(1) or row
    )
    df = spark.createDataFrame(rdd, "id bigint")
    store.declare(numbers=df.schema)
    for _ in range(COMPACTION_FOLDER_COUNT):
        store.begin().divide("numbers", df, "odd", "even", "id % 2 = 0").commit()
    assert evaluation_count.value == 3 * COMPACTION_FOLDER_COUNT
    assert_same_rows(store.read("numbers", ["odd"]), [(1,), (3,)])
    assert_same_rows(store.read("numbers", ["even"]), [(2,)] * COMPACTION_FOLDER_COUNT)
    assert (
        len(
            {Path(name).parent for name in store.read("numbers", ["even"]).inputFiles()}
        )
        == 1
    )


def test_empty_append_leaves_no_data_files(spark, store):
    store.begin().append("log", spark.range(9).filter("id > 9")).append(
        "log", spark.range(0)
    ).commit()
    assert (
        store.folder.names("log/all"),
        store.parts("log"),
        store.read("log").columns,
    ) == ([], [], ["id"])


def test_store_loads_latest_commit_and_rejects_stale_writer(store):
    for step in range(1, 12):
        stale_store = reopen_store(store)
        store.begin().commit(step=step)
        assert reopen_store(store).progress == {"step": step}
    with pytest.raises(FileExistsError):
        stale_store.begin().commit(step=0)


def test_scratch_folders_are_under_checkpoint_dir(spark):
    assert new_folder_path(spark, "scratch").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder_path(SimpleNamespace(sparkContext=context, conf={}), "scratch")


def test_existing_table_is_never_overwritten(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), str(tmp_path / "table"))


def test_append_preserves_existing_rows_and_assigns_increasing_keys(spark, tmp_path):
    new_df = rollup_readings(frame(spark, make_ramp_readings("room", range(120))))
    first, second = (
        collect_rows(append_to_table(new_df, str(tmp_path / "summaries")))
        for _ in range(2)
    )
    assert max(first)[0] < min(second)[0]
    assert_same_rows(
        spark.read.schema(SUMMARIES_SCHEMA).parquet(str(tmp_path / "summaries")),
        first + second,
    )


def test_summary_upsert_is_idempotent(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    updates_df = rollup_readings(tables.readings)
    first_df = upsert_into_copy(updates_df, tables.summaries, str(tmp_path / "once"))
    second_df = upsert_into_copy(updates_df, first_df, str(tmp_path / "twice"))
    assert_same_rows(
        second_df.select(*SUMMARY_COLUMNS), first_df.select(*SUMMARY_COLUMNS)
    )


def test_feed_merge_is_idempotent(spark, store):
    stored = make_ramp_readings("room", range(2))
    new = make_ramp_readings("room", range(2, 4))
    first_poll = make_arrivals([stored[0]._replace(temperature=0.0), new[0], new[0]], 1)
    for _ in range(2):
        merged_df = merge_feed_into_store(
            store, frame(spark, first_poll, ARRIVALS_SCHEMA), frame(spark, stored)
        )
        assert_same_rows(
            merged_df, [(*stored[0], None, 1), (*stored[1], None, 0), (*new[0], 1, 2)]
        )
    assert store.version == 1
    merged_df = merge_feed_into_store(
        store,
        frame(spark, make_arrivals(new, 2), ARRIVALS_SCHEMA),
        frame(spark, stored),
    )
    assert_same_rows(merged_df.select(*READING_COLUMNS), stored + new)


def test_any_table_can_be_mapped_to_readings(spark):
    rows = [(7, "2024-01-01 00:00:05", value) for value in (1.5, math.nan, -math.inf)]
    source_df = spark.createDataFrame(rows, ["a.b", "`t`", "id"])
    readings_df = as_readings(source_df, series="a.b", time="`t`", value="id")
    assert_same_rows(
        readings_df, [(None, "7", at(5), value) for value in (1.5, None, None)]
    )
    with pytest.raises(ValueError, match="no column celsius"):
        as_readings(source_df, series="a.b", time="`t`", value="celsius")


def test_row_with_unparseable_timestamp_is_retained(spark):
    rows = [(row.id, str(row.datetime), "20") for row in make_ramp_readings("room")] + [
        ("room", "yesterday", "warm")
    ]
    readings_df = as_readings(
        spark.createDataFrame(rows, ["a", "b", "c"]), series="a", time="b", value="c"
    )
    assert_same_rows(
        run_pass(readings_df, frame(spark, [], SUMMARIES_SCHEMA)).readings,
        [(None, "room", None, None)],
    )


def test_parse_time_requires_full_format_match_in_any_session_timezone(strained):
    valid = {
        "2024-03-31 02:30:00.5": datetime(2024, 3, 31, 2, 30, 0, 500_000),
        "0001-01-01 00:00:00.0": datetime.min,
        "29/02/2024T23:59": datetime(2024, 2, 29, 23, 59),
    }
    invalid = [None, "", "29/02/2023T00:00", "1/02/2024T00:00", "01/01/0000T00:00"]
    invalid += ["01/01/2024T24:00", "01/01/2024T00:0\u0663"]
    invalid += [
        "2024-01-01 00:00:00",
        "2024-01-01 00:00:00.12",
        "2024-01-01 00:00:60.0",
        "2024-01-01 00:00:00.0\n",
    ]
    source_df = strained.createDataFrame(
        [(text,) for text in [*valid, *invalid]], ["a.b"]
    )
    parsed_df = parse_time(
        source_df, "a.b", ["yyyy-MM-dd HH:mm:ss.S", "dd/MM/yyyy'T'HH:mm"], into="time"
    )
    assert_same_rows(parsed_df, (valid | dict.fromkeys(invalid)).items())
    assert parse_time(source_df, "a.b").dtypes == [("a.b", "timestamp_ntz")]
    for pattern in ("yy-MM-dd", "HH:mm", "yyyy-MM-dd z"):
        with pytest.raises(ValueError, match="time pattern"):
            parse_time(source_df, "a.b", pattern)


def test_retained_text_is_reparsed_with_additional_format(spark, store):
    timestamps = [
        f"{row.datetime}{'.0' * (slot < 30)}"
        for slot, row in enumerate(make_ramp_readings("room"))
    ]
    df = spark.createDataFrame(
        [("room", text, 20.0) for text in timestamps], ["id", "taken", "temperature"]
    )
    outcome_counts_df = (
        compact_with_text_times(store, df, "taken").groupBy("fate").count()
    )
    assert_same_rows(outcome_counts_df, [("waiting", 30), ("unparsed", 30)])
    assert_same_rows(store.read("text_readings"), df)
    compact_with_text_times(
        store, df.limit(0), "taken", ["yyyy-MM-dd HH:mm:ss.S", "yyyy-MM-dd HH:mm:ss"]
    )
    assert (store.read("summaries").count(), store.read("text_readings").count()) == (
        1,
        0,
    )


def test_summary_key_overflow_raises(spark):
    max_key_df = frame(
        spark,
        [make_summary("hall", MIDNIGHT, 3)._replace(reference=2**63 - 1)],
        SUMMARIES_SCHEMA,
    )
    with pytest.raises(ValueError, match="no room for new row keys"):
        run_pass(frame(spark, make_ramp_readings("room")), max_key_df)


def test_each_line_is_parsed_or_quarantined_with_first_error(spark, store):
    lines = [(number, "dump.txt", line) for number, line in enumerate(EDGE_CASE_LINES)]
    stage_lines(store, frame(spark, lines, READING_LINES_SCHEMA))[1].commit()
    expected = [(*row, EDGE_CASE_LINES[row[2]]) for row in lines]
    assert_same_rows(
        store.read("quarantine"), [row for row in expected if row[-1] != "ok"]
    )
    assert_same_rows(
        store.read("readings").select("reference"),
        [row[:1] for row in expected if row[-1] == "ok"],
    )


def test_window_can_span_files_and_batches(store, tmp_path):
    lines = [
        f"kühl;{row.datetime}.0;{row.temperature}"
        for row in make_ramp_readings("kühl", range(62))
    ]
    batches = {
        "monday": {
            "a.txt": ["id;datetime;temperature", *lines[:20]],
            "b.txt": lines[20:40],
        },
        "tuesday": {"c.txt": lines[40:]},
    }
    for folder, files in batches.items():
        (tmp_path / folder).mkdir()
        for name, content in files.items():
            (tmp_path / folder / name).write_text(
                "\r\n".join(content), encoding="utf-8"
            )
        summarise_dumps(store, str(tmp_path / folder))

    assert collect_rows(
        store.read("summaries").select("id", "datetime", "average")
    ) == [("kühl", MIDNIGHT, 23.0)]
    assert collect_rows(store.read("quarantine").select("file_name", "status")) == [
        ("a.txt", "bad_datetime")
    ]
    assert store.read("readings").count() == 2


def test_csv_export_round_trips_any_id(spark):
    ids = [*IDS, "\t", "\ufeffx", "\\N", "x" * 5000]
    ids += [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(' ,"\\\r\n\x00#aé', repeat=length)
    ]
    rows = [
        make_summary(name, at(n % 100 * 86_400.5), 1 + n % 3, None if n % 4 else 1 / 3)
        for n, name in enumerate(ids)
    ]
    summaries_df = frame(spark, rows, SUMMARIES_SCHEMA)
    folder = new_folder_path(spark, "export")
    write_export(summaries_df, folder)
    assert_same_rows(read_export(spark, folder), format_for_export(summaries_df))
    csv_path = next(Path(folder, "resolution=5 min", "month=2024-01").glob("*.csv"))
    assert csv_path.read_text().startswith('"reference","id","window_start"')
