"""Tests that every built-in analysis with a brute-force reference SQL query returns the same rows as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from shapegrid.queries.catalogue import discover_analyses, stated_sql
from tests.support import AnalysisResults, assert_same_rows, run_sql


@pytest.fixture(scope="module", params=["sample", "odd", "odd as if huge", "empty"])
def outcomes(request, spark):
    """Return the results of the selected analyses and their reference SQL, running Spark and DuckDB concurrently."""
    data_dir = request.getfixturevalue(f"{request.param.split()[0]}_dir")
    module_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected = {
        params["analysis"]
        for params in module_params
        if params["outcomes"] == request.param
    }
    with ThreadPoolExecutor(1) as pool:
        expected = {
            analysis: pool.submit(run_sql, stated_sql(analysis), data_dir)
            for analysis in selected
        }
        return (
            AnalysisResults(
                spark, data_dir, selected, as_if_huge=request.param.endswith("huge")
            ),
            expected,
        )


@pytest.mark.parametrize(
    "analysis", list(filter(stated_sql, discover_analyses().values()))
)
def test_analysis_matches_reference_sql(analysis, outcomes, empty_dir):
    results, expected = outcomes
    assert len(expected[analysis].result()) > 0 or results.data_dir == empty_dir
    assert_same_rows(results.table(analysis), expected[analysis].result())
