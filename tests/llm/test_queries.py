"""Tests for the corpus queries and pipeline on sample and empty tables."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_tables,
)
from yardflow.llm import queries, sql
from yardflow.llm.__main__ import main
from yardflow.sources.extracts import read_table
from yardflow.sources.scratch import materialize


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


def test_cli_writes_complete_result(spark, data_dir, tmp_path):
    main(["secret_findings", data_dir, f"{tmp_path}/found"])
    assert (
        spark.read.parquet(f"{tmp_path}/found").count()
        == read_table(spark, data_dir, "documents").count()
    )


def test_inner_product_search_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_by_inner_product(spark, data_dir),
        sql.TOP_INNER_PRODUCTS,
        data_dir,
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_text(spark, data_dir):
    scores_df = queries.language_model_scores(spark, data_dir)
    assert (
        scores_df.filter(~F.col("held_out"))
        .agg(F.sum("n_tokens") == F.max("train_tokens"))
        .first()[0]
    )
    score, baseline_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > 0.95 * baseline_score


def test_each_source_is_within_half_a_document_of_its_target(spark, data_dir):
    sizes = {
        row.doc_id: len(split_words(row.text))
        for row in read_table(spark, data_dir, "documents").collect()
    }
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, data_dir).collect():
        assert row.size == sizes.pop(row.doc_id) and row.taken <= 3 * row.size
        rows_by_source[row.source, row.source_size, row.target].append(row)
    assert not sizes and sum(
        target - size for _, size, target in rows_by_source
    ) == pytest.approx(0, abs=1e-6)
    for (_, size, target), rows in rows_by_source.items():
        assert size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )


@pytest.mark.parametrize(
    ("query", "table", "label", "fold", "accuracy"),
    [
        (queries.document_languages, "documents", "lang", (5, 0), 0.99),
        (queries.quality_scores, "labels", "quality", (4, 2), 0.99),
        (queries.toxicity_scores, "labels", "toxic", (5, 0), 0.97),
    ],
)
def test_models_predict_true_labels_when_held_out_labels_are_corrupted(
    spark, data_root, tmp_path, query, table, label, fold, accuracy
):
    data_dir = str(data_root / "sf0.1")
    tables = {
        name: read_table(spark, data_dir, name).toArrow().to_pylist()
        for name in ("documents", "labels")
    }
    true_labels = {}
    for row in tables[table]:
        if zlib.crc32(str(row["doc_id"]).encode()) % fold[0] == fold[1]:
            true_labels[row["doc_id"]], row[label] = row[label], (
                "wrong" if label == "lang" else 1 - row[label]
            )
    held_out_df = query(spark, write_tables(tmp_path, **tables)).filter("held_out")
    predictions = dict(
        held_out_df.select(
            "doc_id", "lang_pred" if label == "lang" else "predicted"
        ).collect()
    )
    assert sum(
        predictions[key] == value for key, value in true_labels.items()
    ) >= accuracy * len(true_labels)


def test_every_pipeline_stage_takes_effect(spark, tmp_path):
    # The low-quality text and the password are synthetic.
    clean_rows = [(key, generate_text(key, 60 + key)) for key in range(300)]
    low_quality_rows = [
        (key, "!! ".join(generate_text(key).upper().split())) for key in range(300, 380)
    ]
    injected_rows = [
        (400, clean_rows[0][1].replace(" ", "  ", 1)),
        (401, f"{generate_text(401, 300)} password=hunter2hunter2"),
    ]
    rows = [
        {
            "doc_id": key,
            "text": text,
            "source": [None, "a", "b"][len(text or "") % 3],
            "n_chars": len(text or ""),
        }
        for key, text in clean_rows + low_quality_rows + injected_rows + EDGE_CASE_ROWS
    ]
    positive_labels = [{"doc_id": key, "quality": 1} for key in range(300) if key % 3]
    data_dir = write_tables(tmp_path, documents=rows, labels=positive_labels)
    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())

    filtered_ids, deduplicated_ids, redacted_ids, mixed_ids, _ = (
        [row.doc_id for row in result] for result in results
    )
    assert {*range(300), 400, 401, 9005, None} <= set(filtered_ids) and not set(
        range(300, 380)
    ) & set(filtered_ids)
    assert (
        400 not in deduplicated_ids
        and {*range(300), 401, None} <= set(deduplicated_ids)
        and deduplicated_ids.count(9005) == 1
    )
    assert Counter(redacted_ids) == Counter(deduplicated_ids)
    [redacted_row] = (row for row in results[2] if row.doc_id == 401)
    assert redacted_row.text.endswith(
        "password=[SECRET]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert (
        set(mixed_ids) < set(redacted_ids) and 1 < max(Counter(mixed_ids).values()) <= 3
    )
    assert_same_rows(docs.filter("piece = 0").select("doc_id"), zip(mixed_ids))
