"""Tests for CLI commands, input validation and exit codes."""

import threading
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.rows import at, children, make_arrivals, make_ramp_readings, write_parquet
from tierfold import HOUR, TableStore, cli
from tierfold.cli import main
from tierfold.schemas import ARRIVALS_SCHEMA, READINGS_SCHEMA, SUMMARIES_SCHEMA


@pytest.fixture
def locations(tmp_path):
    return {
        "--readings": write_parquet(
            tmp_path / "readings.parquet",
            make_ramp_readings("room", range(125)),
            READINGS_SCHEMA,
        ),
        "--summaries": write_parquet(
            tmp_path / "summaries.parquet",
            children("hall", HOUR, range(24)),
            SUMMARIES_SCHEMA,
        ),
        "--target": str(tmp_path / "target"),
    }


def run(spark, command, options):
    return main(
        [command, *(arg for option in options.items() for arg in option)], spark
    )


def stored_types(spark, locations):
    return (
        TableStore(spark, locations["--target"]).read("summaries").select("id", "type")
    )


def test_compact_reports_each_tier_without_modifying_sources(
    spark, locations, tmp_path, capsys
):
    source_paths = [Path(locations[option]) for option in ("--readings", "--summaries")]
    original_contents = [path.read_bytes() for path in source_paths]
    assert run(spark, "compact", locations) == 0
    assert "closed_windows" in capsys.readouterr().out
    assert [path.read_bytes() for path in source_paths] == original_contents
    assert_same_rows(
        TableStore(spark, locations["--target"]).read("report"),
        [
            (1, 125, 1, 2, 2, 0, 120, 5),
            (2, 2, 1, 0, 0, 0, 0, 2),
            (3, 24, 1, 1, 1, 0, 24, 0),
        ],
    )

    assert (
        run(
            spark,
            "export",
            {"--store": locations["--target"], "--output": str(tmp_path / "csv")},
        )
        == 0
    )
    assert {path.name for path in (tmp_path / "csv").glob("resolution=*")} == {
        "resolution=5 min",
        "resolution=day",
    }


def test_ingest_dumps_then_flush_and_consolidate_store(spark, locations, tmp_path):
    (tmp_path / "dumps").mkdir()
    lines = [
        f"cellar;{row.datetime};4.5"
        for row in make_ramp_readings("cellar", range(55), at(-2 * 86_400))
    ]
    (tmp_path / "dumps" / "cellar.txt").write_text("\n".join(lines))
    target = locations["--target"]

    assert run(spark, "compact", locations) == 0
    assert (
        run(spark, "ingest", {"--dumps": str(tmp_path / "dumps"), "--target": target})
        == 0
    )
    assert run(spark, "flush", {"--store": target}) == 0
    assert run(spark, "consolidate", {"--store": target}) == 0

    store = TableStore(spark, target)
    assert_same_rows(
        stored_types(spark, locations),
        [("room", 1), ("room", 1), ("hall", 3), ("cellar", 1)],
    )
    assert store.read("summaries").select("reference").distinct().count() == 4
    assert collect_rows(store.read("readings").groupBy("id").count()) == [("room", 5)]


@pytest.mark.parametrize("command", ["compact-by-tier", "backfill"])
def test_resumable_commands_are_idempotent(spark, locations, command):
    assert [run(spark, command, locations) for _ in range(2)] == [0, 0]
    assert_same_rows(
        stored_types(spark, locations), [("room", 1), ("room", 1), ("hall", 3)]
    )


def test_missing_table_or_column_fails_before_writing(
    spark, locations, tmp_path, caplog
):
    missing_column_path = write_parquet(
        tmp_path / "narrow.parquet",
        [row[:3] for row in make_ramp_readings("room")],
        READINGS_SCHEMA[:3],
    )
    assert (
        run(spark, "compact", locations | {"--summaries": str(tmp_path / "nowhere")})
        == 1
    )
    assert run(spark, "compact", locations | {"--readings": missing_column_path}) == 1
    assert "no Parquet table" in caplog.text and "no column temperature" in caplog.text
    assert not Path(locations["--target"]).exists()


def test_stream_command_runs_until_stop_signal(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "target")

    class FirstCommitEvent(threading.Event):
        def is_set(self):
            return TableStore(spark, target).version > 0

    monkeypatch.setattr(cli, "_stop_on_signal", FirstCommitEvent)
    write_parquet(
        tmp_path / "feed" / "1.parquet",
        make_arrivals(make_ramp_readings("room"), 1),
        ARRIVALS_SCHEMA,
    )
    assert (
        run(spark, "stream", {"--feed": str(tmp_path / "feed"), "--target": target})
        == 0
    )
    assert not spark.streams.active
    assert collect_rows(stored_types(spark, {"--target": target})) == [("room", 1)]


def test_runs_query_by_name(spark, locations, tmp_path):
    assert (
        main(
            [
                "query",
                "series_extent",
                "--data",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out")).select("id", "n")
    ) == [("room", 125)]
