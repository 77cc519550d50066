"""Test full compaction passes and the jobs built on them against the brute-force reference implementation."""

from datetime import timedelta
from itertools import islice

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.brute_force import group_by_key, drop_reference
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.rows import (
    MIDNIGHT,
    Reading,
    Summary,
    at,
    children,
    frame,
    make_ramp_readings,
    make_reading,
    make_summary,
)
from tierfold import FIVE_MINUTES, HOUR, Policy, Tables, Tier, run_pass
from tierfold.operators.audit import BLOCK_WINDOWS
from tierfold.plans import compaction, housekeeping, resumable
from tierfold.plans.backfill import backfill, backfill_days
from tierfold.plans.compaction import (
    UNUSABLE,
    WAITING,
    get_tier_partition,
    stage_first_tier,
    stage_pass,
)
from tierfold.plans.passes import run_tier
from tierfold.queries.compaction import backfill_by_day
from tierfold.queries.targets import reopen_store
from tierfold.schemas import READING_COLUMNS, SUMMARIES_SCHEMA

TINY_TIER = Tier(1, timedelta(seconds=20), timedelta(seconds=5), 3)
TIMES = st.none() | st.integers(-45, 45).map(at)
TEMPERATURES = st.none() | st.integers(-999, 999).map(
    lambda twentieths: twentieths / 20
)
MEASUREMENTS = st.tuples(TIMES, TEMPERATURES)


def commit_pass(store, readings, summaries=None):
    history = (
        None if summaries is None else frame(store.spark, summaries, SUMMARIES_SCHEMA)
    )
    stage_pass(store, frame(store.spark, readings), history)[1].commit()


def assert_store_matches(store, expected):
    assert_same_rows(store.read("readings"), expected.readings)
    assert_same_rows(
        store.read("summaries").drop("reference"), drop_reference(expected.summaries)
    )


def expected_backfill(readings, summaries):
    tables, appended = brute_force.Tables([], summaries, []), []
    readings_by_day = group_by_key(
        [row for row in readings if row.datetime], lambda row: row.datetime.date()
    )
    for day, rows in sorted(readings_by_day.items()):
        tables = brute_force.run_pass(tables.readings + rows, tables.summaries)
        appended += [(day, *row) for row in drop_reference(tables.appended)]
    return tables._replace(
        readings=tables.readings + [row for row in readings if not row.datetime],
        appended=appended,
    )


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    st.lists(st.lists(MEASUREMENTS, min_size=4, max_size=25), min_size=15, max_size=15)
)
def test_run_tier_matches_reference_on_arbitrary_series(spark, all_series):
    rows = [
        make_reading(str(i), *measurement)
        for i, series in enumerate(all_series)
        for measurement in series
    ]
    outcomes, retained = brute_force.close(rows, TINY_TIER)
    run = run_tier(frame(spark, rows), TINY_TIER)
    assert_same_rows(
        run.summaries.drop("reference"),
        drop_reference(brute_force.summarise(outcomes, TINY_TIER)),
    )
    assert_same_rows(run.retained, retained)
    assert_same_rows(
        run.audit.select("id", "window_start", "n", "deleted"),
        [
            (window.id, window.start, len(window.members), len(window.deleted))
            for window in outcomes
        ],
    )


def test_single_pass_compacts_full_day_into_one_row(store):
    commit_pass(store, make_ramp_readings("room", range(17_280)))
    assert collect_rows(
        store.read("summaries").select("datetime", "average", "type")
    ) == [(MIDNIGHT, 23.0, 3)]
    assert store.read("readings").isEmpty()
    assert store.read("audit").count() == 288 + 24 + 1


def test_late_rows_reopen_window_and_must_meet_min_count_independently(store):
    commit_pass(
        store,
        [
            *make_ramp_readings("few", range(61)),
            *make_ramp_readings("waiting"),
            *make_ramp_readings("replayed"),
            *make_ramp_readings("split", range(59)),
        ],
    )
    commit_pass(
        store,
        [
            *make_ramp_readings("few", range(3)),
            *make_ramp_readings("waiting", range(3)),
            *make_ramp_readings("replayed"),
            *make_ramp_readings("split", [59]),
        ],
    )
    summary_counts, reading_counts = (
        dict(collect_rows(store.read(name).groupBy("id").count()))
        for name in ("summaries", "readings")
    )
    assert summary_counts == {"few": 1, "waiting": 1, "replayed": 2, "split": 1}
    assert reading_counts == {"few": 1, "waiting": 3}
    assert store.read("summaries").select("reference").distinct().count() == 5


def test_pass_is_idempotent_and_new_keys_exceed_existing_keys(store, odd_dir):
    readings = read_table_rows(odd_dir, "readings", Reading)
    summaries = read_table_rows(odd_dir, "summaries", Summary)
    expected = brute_force.run_pass(readings, summaries)
    commit_pass(store, readings, summaries)
    after_first_pass = collect_rows(store.read("summaries"))
    commit_pass(store, [])

    assert_store_matches(store, expected)
    assert_same_rows(store.read("summaries"), after_first_pass)
    new_keys = {row[0] for row in after_first_pass} - {
        row.reference for row in summaries
    }
    assert len(new_keys) == sum(row.reference is None for row in expected.summaries)
    assert min(new_keys) > max(row.reference for row in summaries)


def test_incremental_passes_quarantine_invalid_readings_without_extra_scan(
    store, monkeypatch
):
    invalid_rows = [
        make_reading(None, MIDNIGHT),
        make_reading("room", None),
        make_reading(None, None, None),
    ]
    pending_rows = make_ramp_readings("room", range(3))
    commit_pass(store, invalid_rows + pending_rows)
    commit_pass(store, invalid_rows * 2)
    monkeypatch.setattr(
        compaction,
        "unusable",
        lambda rows: pytest.fail("the waiting readings were searched"),
    )
    restarted = reopen_store(store)
    commit_pass(restarted, invalid_rows)
    assert_same_rows(restarted.read("readings", [WAITING]), pending_rows)
    assert_same_rows(restarted.read("readings", [UNUSABLE]), invalid_rows * 4)


def test_invalid_readings_are_not_lost_or_recounted_across_jobs(spark, store):
    invalid_rows = [make_reading(None, MIDNIGHT), make_reading("room", None)]
    for rows in ([], [], invalid_rows):
        commit_pass(store, rows)
    stage_first_tier(store, frame(spark, invalid_rows))[1].commit()
    result, transaction = stage_pass(
        store, frame(spark, make_ramp_readings("room", range(3)))
    )
    transaction.commit()
    assert result.runs[0].report.first()["input_rows"] == 3
    assert_same_rows(
        store.read("readings").filter("id IS NULL OR datetime IS NULL"),
        invalid_rows * 2,
    )


def test_pass_rewrites_only_tiers_with_deleted_rows(spark, store):
    def get_tier_files(tier):
        return set(store.read("summaries", [get_tier_partition(tier)]).inputFiles())

    # The history includes a duplicate row, a row with null statistics and rows with a null id or timestamp.
    history = children("room", FIVE_MINUTES, range(10)) + children(
        "room", HOUR, [-3, -3]
    )
    history += [
        make_summary(None, MIDNIGHT, 1),
        make_summary("room", None, 2),
        make_summary("other", MIDNIGHT, 1, None),
    ]
    commit_pass(store, [], history)
    five_minute_files = get_tier_files(FIVE_MINUTES)
    hourly_files = get_tier_files(HOUR)

    result, _ = stage_pass(reopen_store(store), frame(spark, []))
    assert not result.permanent.inputFiles() and hourly_files.isdisjoint(
        result.runs[1].inputs.inputFiles()
    )
    assert_same_rows(result.summaries, history)

    commit_pass(store, make_ramp_readings("room", start=at(3000)))
    assert five_minute_files < get_tier_files(
        FIVE_MINUTES
    ) and hourly_files == get_tier_files(HOUR)
    assert store.read("summaries").count() == len(history) + 1

    commit_pass(store, make_ramp_readings("room", start=at(3300)))
    expected = [
        (None, MIDNIGHT, 1),
        ("room", None, 2),
        ("other", MIDNIGHT, 1),
        ("room", MIDNIGHT, 2),
    ]
    assert_same_rows(store.read("summaries").select("id", "datetime", "type"), expected)


@pytest.mark.parametrize("gap", [BLOCK_WINDOWS - 1, BLOCK_WINDOWS])
def test_audit_shuffles_only_for_long_runs_of_empty_windows(spark, gap, capsys):
    readings = frame(
        spark,
        [make_reading("room", MIDNIGHT), make_reading("room", at(300 * (gap + 1)))],
    )
    audit = run_pass(readings, frame(spark, [], SUMMARIES_SCHEMA)).audit
    audit.explain()
    assert ("Exchange" in capsys.readouterr().out) == (gap == BLOCK_WINDOWS)
    assert_same_rows(
        audit.select("window_start"), [(at(300 * i),) for i in range(gap + 1)]
    )


def test_store_rejects_second_history_load_and_mismatched_tiers(spark, store):
    commit_pass(store, make_ramp_readings("room"))
    readings = frame(spark, make_ramp_readings("room"))
    summaries = frame(spark, [], SUMMARIES_SCHEMA)
    with pytest.raises(ValueError, match="summaries already"):
        stage_pass(store, readings, summaries)
    with pytest.raises(ValueError, match="summaries already"):
        backfill(store, readings, summaries)
    with pytest.raises(ValueError, match="another job"):
        resumable.begin_pass(store, readings, summaries)
    with pytest.raises(ValueError, match="other tiers"):
        stage_pass(store, readings, policy=Policy((TINY_TIER,)))


def test_single_tier_policy_retains_all_stored_summaries(spark):
    stored = frame(spark, children("room", FIVE_MINUTES, range(13)), SUMMARIES_SCHEMA)
    assert (
        run_pass(
            frame(spark, make_ramp_readings("room")), stored, Policy((FIVE_MINUTES,))
        ).summaries.count()
        == 14
    )


def test_interrupted_tier_is_not_visible_and_reruns_on_restart(spark, store):
    readings = make_ramp_readings("room", range(60 * 13 + 5), at(23 * 3600))
    summaries = children("room", HOUR, range(23))
    sources = frame(spark, readings), frame(spark, summaries, SUMMARIES_SCHEMA)
    resumable.begin_pass(store, *sources)
    after_first_tier = collect_rows(store.read("summaries"))

    resumable.append_next_tier(reopen_store(store))
    assert_same_rows(reopen_store(store).read("summaries"), after_first_tier)

    restarted = reopen_store(store)
    resumable.begin_pass(restarted, *sources)
    resumable.finish_pass(restarted)
    assert_store_matches(restarted, brute_force.run_pass(readings, summaries))
    assert resumable.append_next_tier(restarted) is None


def test_backfill_matches_sequential_daily_passes(spark, sample_dir):
    expected = expected_backfill(
        read_table_rows(sample_dir, "readings", Reading),
        read_table_rows(sample_dir, "summaries", Summary),
    )
    assert expected.appended
    assert_same_rows(backfill_by_day(spark, sample_dir), expected.appended)


def test_backfill_resumes_after_last_completed_day(spark, store):
    across_midnight = make_ramp_readings(
        "room", [*range(719), *range(720, 800)], at(23 * 3600)
    )
    readings = [*across_midnight, make_reading("room", None), make_reading(None, at(5))]
    summaries = children("room", HOUR, range(23))
    sources = frame(spark, readings), frame(spark, summaries, SUMMARIES_SCHEMA)

    assert list(islice(backfill_days(store, *sources), 1)) == [MIDNIGHT.date()]
    assert backfill(reopen_store(store), *sources) == 1
    assert backfill(reopen_store(store), *sources) == 0
    assert_store_matches(reopen_store(store), expected_backfill(readings, summaries))


def test_every_reading_is_archived_by_day_or_retained(spark, store, odd_dir):
    readings = Tables(spark, odd_dir).readings
    housekeeping.archive_purged(store, readings)
    archive = store.read("archive")
    assert_same_rows(
        archive.select(*READING_COLUMNS).unionByName(store.read("readings")), readings
    )
    assert archive.filter(
        "NOT contains(_metadata.file_path, concat('/day=', date(datetime), '/'))"
    ).isEmpty()


def test_flush_summarises_and_removes_only_stale_open_windows(spark, store):
    retained = [
        *make_ramp_readings("dead"),
        make_reading("dead", None),
        make_reading("a day ago", at(600)),
        make_reading("live", at(600 + 86_400)),
    ]
    housekeeping.flush_stale(
        store,
        frame(
            spark,
            [
                *retained,
                *make_ramp_readings("dead", range(60, 115)),
                *make_ramp_readings("thin", range(9)),
            ],
        ),
    )
    assert collect_rows(store.read("summaries").select("id", "datetime", "type")) == [
        ("dead", at(300), 1)
    ]
    assert_same_rows(store.read("readings"), retained)
