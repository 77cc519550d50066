"""Tests for the built-in corpus queries and the pipeline, using sample tables and edge-case rows."""

import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import edge_case_documents, frame
from tierfold.llm import queries
from tierfold.queries import get_reference_sql

FOLDS = {
    queries.toxicity_scores: (0, 5),
    queries.quality_scores: (1, 3),
    queries.language_labels: (2, 4),
    queries.text_likelihoods: (2, 7),
}


def ids_of(docs):
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


@pytest.mark.parametrize(
    "query",
    [queries.near_copies, queries.exact_copies],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_reference_sql(query))
        result = query(spark, sample_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("query", FOLDS, ids=lambda query: query.__name__)
def test_held_out_rows_do_not_leak_into_training(spark, sample_dir, tmp_path, query):
    fold_index, num_folds = FOLDS[query]
    is_held_out = queries.in_fold(fold_index, num_folds)
    # Deliberately corrupt the held-out rows.
    queries.table(spark, sample_dir, "documents").selectExpr(
        "doc_id",
        *(
            f"IF({is_held_out}, reverse({name}), {name}) AS {name}"
            for name in ("text", "lang")
        ),
    ).write.parquet(f"{tmp_path}/documents.parquet")
    queries.table(spark, sample_dir, "labels").selectExpr(
        "doc_id",
        *(
            f"IF({is_held_out}, 1 - {name}, {name}) AS {name}"
            for name in ("quality", "toxic")
        ),
    ).write.parquet(f"{tmp_path}/labels.parquet")

    baseline, corrupted = (
        sorted(query(spark, data_dir).collect())
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert len(baseline) == queries.table(spark, sample_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % num_folds == fold_index)
        for row in baseline
    )
    scores = [
        [row.score for row in rows if not row.held_out]
        for rows in (baseline, corrupted)
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-3)


def test_each_stage_applies_its_operator(spark, sample_dir):
    stage_dfs = [queries.table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage(spark, stage_dfs[-1], sample_dir).checkpoint())
    assert all(docs.columns == stage_dfs[0].columns for docs in stage_dfs[:-1])

    _, language_filtered, deduplicated, decontaminated, mixed, written = map(
        ids_of, stage_dfs
    )
    contaminated = ids_of(
        queries.benchmark_contamination(spark, sample_dir).filter("contaminated")
    )
    assert language_filtered == ids_of(
        queries.language_labels(spark, sample_dir).filter("NOT rejected")
    )
    assert (
        deduplicated
        == ids_of(
            queries.near_copies(spark, sample_dir).filter("doc_id = component_id")
        )
        & language_filtered
        != language_filtered
    )
    assert decontaminated == deduplicated - contaminated != deduplicated
    assert set(mixed) < set(decontaminated) and set(mixed.values()) == {1, 2}
    assert written == mixed
    assert sorted(corpus_pipeline.run(spark, sample_dir).collect()) == sorted(
        stage_dfs[-1].collect()
    )


@pytest.mark.parametrize(
    "name, stays, goes",
    [
        ("language_id", {9005: 1, 9007: 2, None: 1}, [9000, 9001, 9002, 9003]),
        (
            "near_duplicates",
            {9000: 1, 9001: 1, 9005: 1, 9007: 1, 9010: 1},
            [9006, 9008, 9009, None],
        ),
        ("decontamination", {9000: 1, 9001: 1, 9005: 1, 9007: 2}, [None]),
        ("source_mixing", {9004: 2, 9007: 4}, [9000, 9001, 9002, None]),
        ("token_files", {9000: 1, 9005: 1, 9007: 2}, [None]),
    ],
)
def test_stages_handle_edge_case_and_empty_tables(spark, sample_dir, name, stays, goes):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = frame(spark, edge_case_documents())
    result = stage(spark, docs, sample_dir)
    id_counts = ids_of(result)
    assert {
        doc_id: id_counts[doc_id] for doc_id in [*stays, *goes]
    } == stays | dict.fromkeys(goes, 0)
    assert name == "token_files" or set(result.collect()) <= set(docs.collect())
    assert stage(spark, frame(spark, []), sample_dir).collect() == []
