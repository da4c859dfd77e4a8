"""End-to-end tests for the search jobs over files and JDBC, and for the CLI."""

from __future__ import annotations

import json
import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from shapegrid import cli
from shapegrid.index import GridIndex
from shapegrid.queries import catalogue, sql
from shapegrid.queries.indexing import BUILD_INDEX_SQL
from shapegrid.queries.searching import SIMILARITY_SEARCH_SQL
from shapegrid.sources.store import Store
from shapegrid.sources.tables import ARRIVALS, QUERIES, SERIES

GROWN_SEARCH_SQL = (
    f"SELECT * FROM {sql.ranked(sql.candidates(sql.QUERIES, sql.SERIES_AFTER_APPEND))}"
)


@pytest.fixture
def paths(new_odd_index, odd_dir, tmp_path):
    """Return the index, collection, query and result paths for a search job."""
    return (
        new_odd_index(),
        SERIES.path(odd_dir),
        QUERIES.path(odd_dir),
        str(tmp_path / "result"),
    )


def read_postings(spark, url: str, table: str):
    df = spark.read.jdbc(url, table)
    return df.withColumnsRenamed({"id_gr": "grid_id", "id_ts": "series_id"})


def test_full_cycle_runs_from_cli(spark, tmp_path, capsys, monkeypatch):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    monkeypatch.setattr(cli, "start_session", lambda: spark)
    manifest = run_cli("generate-walks", tmp_path / "walks", 200, "--length", 32)
    run_cli("generate-queries", tmp_path / "queries", 5, "--length", 32, "--seed", 42)
    command = "full-cycle", manifest, tmp_path / "queries", tmp_path / "work", "--k", 1
    assert json.loads(run_cli(*command)) == json.loads(run_cli(*command))
    assert GridIndex.open(spark, str(tmp_path / "work/index")).is_clustered
    matches = Store.open(spark, str(tmp_path / "work/result")).read("matches")
    assert sorted(matches.collect()) == [
        (query_id, query_id, 0.0, 1) for query_id in range(5)
    ]
    assert (
        spark.read.text(
            json.loads(run_cli(*command, "--as-text"))["tables"]["lines"]
        ).count()
        == 5
    )
    assert "candidates" in run_cli(
        "sweep-thresholds",
        tmp_path / "work/index",
        tmp_path / "queries",
        "--limit",
        0.5,
    )


def test_runs_analysis_by_name(spark, odd_dir, tmp_path):
    assert (
        catalogue.run_analysis(spark, "cell_occupancy", odd_dir, str(tmp_path))
        .read("result")
        .count()
        == 15
    )
    with pytest.raises(ValueError, match="choose from"):
        catalogue.run_analysis(spark, "cell_ocupancy", odd_dir, str(tmp_path))


def test_docs_list_every_job_and_analysis():
    root = Path(__file__).parents[1]
    readme, analyses_doc = (
        (root / name).read_text("utf-8") for name in ("README.md", "docs/analyses.md")
    )
    assert [
        job for job in cli.JOBS if job.__name__.replace("_", "-") not in readme
    ] == []
    assert [
        name
        for name in catalogue.discover_analyses()
        if f"`{name}`" not in analyses_doc
    ] == []


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "_path" in capsys.readouterr().out
