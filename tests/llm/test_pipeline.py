"""Test that each pipeline stage applies its decisions to the output of the previous stage."""

from __future__ import annotations

from collections import Counter
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shapegrid.llm.corpus import (
    drop_rows_by_key,
    keep_rows_by_key,
    select_texts_with_key,
    load,
    replicate_rows,
)
from shapegrid.operators import joins
from shapegrid.runtime import materialize_as_table
from tests.llm import made_up
from tests.made_up import table, write_folder
from tests.support import assert_same_rows, physical_plan

BENCHMARK_TEXT = made_up.prose(700, 25)
CLEAN = range(100)
JUNK = range(200, 215)
COPIES = range(300, 306)
LEAKS = range(400, 403)


def documents() -> list[tuple]:
    rows = [(doc_id, made_up.prose(doc_id, 200)) for doc_id in CLEAN]
    rows += [(doc_id, made_up.make_low_quality_text(doc_id, 200)) for doc_id in JUNK]
    rows += [
        (doc_id, made_up.mutate_text(made_up.prose(5, 200), doc_id, doc_id % 2))
        for doc_id in COPIES
    ]
    rows += [
        (doc_id, f"{made_up.prose(doc_id, 150)} {BENCHMARK_TEXT}") for doc_id in LEAKS
    ]
    rows += made_up.make_edge_case_rows(long_words=5000)
    return [
        (doc_id, text, None, [None, "web", "books"][(doc_id or 0) % 3], None)
        for doc_id, text in rows
    ]


COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}


def write_data_folder(folder, rows):
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in [*CLEAN[::2], *JUNK[::2]]]
    tables = {
        "documents": table(rows, **COLUMNS),
        "labels": table(labels, doc_id=pa.int64(), quality=pa.int32()),
        "benchmark": table(
            [(1, BENCHMARK_TEXT), (2, None)], item_id=pa.int64(), text=pa.string()
        ),
    }
    return write_folder(folder, tables)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("corpus"), documents())


@pytest.fixture(scope="module")
def ids_after(spark, data_dir):
    """Return the row count per doc_id after each stage, for an input with many conflicting column names."""
    docs_df, counts_by_stage = made_up.table(spark, documents(), **COLUMNS), {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_as_table(stage(spark, docs_df, data_dir))
        counts_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
    return counts_by_stage


def test_quality_stage_drops_low_quality_and_blank_texts(ids_after):
    retained_ids = set(ids_after["quality"])
    assert retained_ids >= {*CLEAN, *COPIES, *LEAKS, None} and not retained_ids & {
        *JUNK,
        -100,
        -101,
        -102,
    }


def test_deduplication_keeps_one_document_per_group(ids_after):
    assert ids_after["quality"] - ids_after["near_duplicates"] == Counter(
        [*COPIES, -7, -7]
    )


def test_decontamination_drops_only_benchmark_leaks(ids_after):
    assert ids_after["near_duplicates"] - ids_after["decontamination"] == Counter(LEAKS)


def test_mixing_upsamples_documents_and_all_rows_are_tokenized(ids_after):
    mixed_counts = ids_after["mixing"]
    assert set(mixed_counts) <= set(ids_after["decontamination"])
    null_source_mean, web_mean, books_mean = (
        mean(mixed_counts[doc_id] for doc_id in CLEAN[offset::3]) for offset in range(3)
    )
    assert 1 < null_source_mean < web_mean < books_mean == 2
    assert ids_after["token_ids"] == mixed_counts


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated]
)
def test_downstream_filters_keep_null_and_empty_texts(spark, data_dir, stage):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [(1, None), (2, None), (3, ""), (None, None)]
    ]
    assert stage(spark, made_up.table(spark, rows, **COLUMNS), data_dir).count() == len(
        rows
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run_pipeline(spark, write_data_folder(tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )


@pytest.mark.parametrize("are_few", [True, False])
def test_drop_rows_by_key_avoids_shuffle_when_keys_fit_in_broadcast(
    spark, data_dir, monkeypatch, are_few
):
    if not are_few:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = load(session, data_dir, "documents")
    should_drop = F.col("doc_id").isNull() | (F.col("doc_id") % 7 == 0)
    filtered_df = drop_rows_by_key(
        docs_df, select_texts_with_key(docs_df.where(should_drop))
    )
    assert (") Exchange" not in physical_plan(filtered_df)) == are_few
    assert_same_rows(filtered_df, docs_df.where(~should_drop))
    assert_same_rows(
        filtered_df,
        keep_rows_by_key(docs_df, select_texts_with_key(docs_df.where(~should_drop))),
    )


def test_applying_materialized_decisions_shuffles_texts_once(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = load(session, data_dir, "documents")
    decisions_df = materialize_as_table(
        select_texts_with_key(docs_df, F.lit(2).alias("copies")).drop("text")
    )
    plan_nodes = physical_plan(replicate_rows(docs_df, decisions_df)).split("\n\n")[1:]
    assert sum(") Exchange" in node for node in plan_nodes) == 2
