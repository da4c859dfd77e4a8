"""Shared test helpers."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from shapegrid.operators import (
    exact_search,
    joins,
    lookups,
    partitioning,
    subsequences,
    tiles,
)
from shapegrid.sources.files import HadoopFileSystem

# Distances are rounded to six decimals, so two correct results differ by far less than one rounding step.
TOLERANCE = 2e-9

CRASH_FOLDERS: list[str] = []


def lower_size_limits(patch: pytest.MonkeyPatch) -> None:
    """Force small tables through the large-table code paths: salting, tiling, partitioning and no broadcasts."""
    patch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    patch.setattr(joins, "ROWS_PER_SALT", 5)
    patch.setattr(tiles, "TILE_ROWS", 24)
    patch.setattr(tiles, "FULL_TILES_PER_TASK", 500)
    patch.setattr(exact_search, "MAX_SCAN_QUERIES", 0)
    patch.setattr(lookups, "MAX_LOOKUP_KEYS", 0)
    patch.setattr(partitioning, "MIN_REGION_ROWS", 12)
    patch.setattr(partitioning, "MAX_REGION_ROWS", 24)
    patch.setattr(subsequences, "WINDOWS_PER_STRETCH", 200)
    patch.setattr(subsequences, "STRETCHES_PER_TILE", 2)


class AnalysisResults:
    """Results of running analyses on one data directory, computed concurrently to save time."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        analyses: Iterable[Callable],
        as_if_huge: bool = False,
    ):
        self.data_dir = data_dir

        def run(analysis: Callable) -> pa.Table:
            return analysis(spark, data_dir).toArrow()

        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
            if as_if_huge:
                lower_size_limits(patch)
            self._outcomes = {
                analysis: pool.submit(run, analysis) for analysis in analyses
            }

    def table(self, analysis: Callable) -> pa.Table:
        return self._outcomes[analysis].result()

    def rows(self, analysis: Callable) -> list[Row]:
        return [Row(**row) for row in self.table(analysis).to_pylist()]


@contextmanager
def crash_before_publishing(folder: str | Path) -> Iterator[None]:
    """Inject and expect a failure after the enclosed job writes its data files, before it commits to ``folder``."""
    CRASH_FOLDERS.append(f"{folder}/")
    try:
        with pytest.raises(Exception, match="the machine went down"):
            yield
    finally:
        CRASH_FOLDERS.remove(f"{folder}/")


def enable_crash_injection(patch: pytest.MonkeyPatch) -> None:
    original_publish_text = HadoopFileSystem.publish_text

    def publish_or_crash(fs: HadoopFileSystem, path: str, text: str) -> None:
        if path.startswith(tuple(CRASH_FOLDERS)):
            raise OSError("the machine went down")
        original_publish_text(fs, path, text)

    patch.setattr(HadoopFileSystem, "publish_text", publish_or_crash)


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


@contextmanager
def rows_scanned() -> Iterator[Callable[..., int]]:
    """Yield a function that returns the number of rows the enclosed checkpoints scanned from a table.

    Tables are matched by path suffix. Pass the ``numFiles`` metric to count opened files instead.
    """
    counts = Counter()
    original_checkpoint = ClassicDataFrame.checkpoint

    def checkpoint_with_metrics(rows: DataFrame) -> DataFrame:
        result = original_checkpoint(rows)
        for scan in find_plan_nodes(rows, "FileSourceScanExec"):
            table = (
                scan.relation()
                .location()
                .rootPaths()
                .head()
                .toString()
                .split("/version=")[0]
            )
            for metric in ("numOutputRows", "numFiles"):
                counts[table, metric] += scan.metrics().apply(metric).value()
        return result

    def sum_metric(suffix: str | tuple[str, ...], metric: str = "numOutputRows") -> int:
        return sum(
            count
            for (table, name), count in counts.items()
            if table.endswith(suffix) and name == metric
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "checkpoint", checkpoint_with_metrics)
        yield sum_metric


def find_plan_nodes(rows: DataFrame, class_name: str) -> Iterator[JavaObject]:
    """Yield the nodes of the given class in the last executed plan of ``rows``."""
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if (node_class := node.getClass().getSimpleName()) == class_name:
            yield node
        elif node_class == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_class.endswith("QueryStageExec"):
            stack.append(node.plan())
        stack += map(node.children().apply, range(node.children().size()))


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect(
        config={"threads": 2, "memory_limit": "3GB", "temp_directory": ""}
    ) as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats within ``TOLERANCE``."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(
        expected.select(actual.column_names)
    )
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _sort_rows(rows: pa.Table) -> pa.Table:
    """Sort by the exact-valued columns first, so that floating-point error does not determine the order."""
    exact_columns, inexact_columns = {}, {}
    for name in rows.column_names:
        column = rows[name]
        if pa.types.is_list(column.type):
            inexact_columns[name] = pa.array(map(repr, column.to_pylist()), pa.string())
        else:
            (inexact_columns if pa.types.is_floating(column.type) else exact_columns)[
                name
            ] = column
    sort_keys = pa.table(
        {**exact_columns, **inexact_columns, "row number": np.arange(rows.num_rows)}
    )
    return rows.take(
        sort_keys.sort_by([(name, "ascending") for name in sort_keys.column_names])[
            "row number"
        ]
    )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"the nulls of {name} differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"the lengths of {name} differ"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
        return
    actual_values, expected_values = (
        values.drop_null().to_numpy(zero_copy_only=False)
        for values in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=TOLERANCE, atol=TOLERANCE, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)
