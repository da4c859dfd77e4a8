"""Input table schemas and the readers that enforce them."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.sources.files import HadoopFileSystem, file_key
from shapegrid.sources.store import Store

FORMAT_BY_SUFFIX = {".orc": "orc", ".json": "json", ".jsonl": "json"}
BYTES_PER_TRIGGER = 8 * 1024**3


@dataclass(frozen=True)
class Table:
    """The definition of an input table.

    ``name`` is its file name in a data directory, and ``stored_as`` is its table name in another job's
    output store. ``optional`` columns may be missing from the files and are then read as null. If
    ``located`` is set, each row also includes the ``file_key`` of its source file.
    """

    name: str
    stored_as: str
    columns: dict[str, str]
    optional: tuple[str, ...] = ()
    located: bool = False

    @property
    def schema(self) -> str:
        return _to_ddl(self.columns)

    def path(self, data_dir: str) -> str:
        return posixpath.join(data_dir, f"{self.name}.parquet")

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from a data directory."""
        return self.read_files(spark, [self.path(data_dir)])

    def read(self, spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
        """Read a file, a directory of files, or another job's output store.

        A missing column raises ``ValueError``, unless it is optional and ``strict`` is false.
        """
        store = Store.open(spark, path)
        if not store.version:
            return self.read_files(spark, [path], strict)
        df = store.read(self.stored_as, *self._locator())
        types = self._checked_types(df, path, strict) | (
            {"file_key": "bigint"} if self.located else {}
        )
        padded_df = df.withColumns(
            {name: F.lit(None) for name in types if name not in df.columns}
        )
        return padded_df.select(
            *(F.col(name).cast(dtype) for name, dtype in types.items())
        )

    def read_files(
        self, spark: SparkSession, paths: list[str], strict: bool = False
    ) -> DataFrame:
        """Read files into one DataFrame: Parquet by default, or ORC or JSON Lines based on the first path's suffix."""
        file_format = _infer_format(paths[0])
        types = self._checked_types(
            spark.read.load(paths[0], file_format), paths[0], strict
        )
        return spark.read.load(
            paths, file_format, _to_ddl(types), mode="FAILFAST"
        ).select("*", *self._locator())

    def stream(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a directory of incoming files, or a single file, as a stream."""
        reader = spark.readStream.format(_infer_format(path)).schema(self.schema)
        if HadoopFileSystem(spark, path).is_file(path):
            # The streaming file source accepts only a directory or a glob.
            path = posixpath.join(
                posixpath.dirname(path), f"{{{posixpath.basename(path)}}}"
            )
        return (
            reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
            .load(path)
            .select("*", *self._locator())
        )

    def so_far(self, spark: SparkSession, path: str) -> DataFrame:
        """Batch-read the files currently in a stream's source directory, which may be empty."""
        return spark.read.load(path, _infer_format(path), self.schema).select(
            "*", *self._locator()
        )

    def _locator(self) -> list[Column]:
        return [file_key()] if self.located else []

    def _checked_types(self, df: DataFrame, path: str, strict: bool) -> dict[str, str]:
        """Check for missing columns and return the declared types, preserving ``array<double>`` where stored."""
        actual_types = dict(df.dtypes)
        missing = [
            name
            for name in self.columns
            if name not in actual_types and (strict or name not in self.optional)
        ]
        if missing:
            raise ValueError(f"{path} lacks the column(s) {', '.join(missing)}")
        return self.columns | {
            name: actual_types[name]
            for name in self.columns
            if actual_types.get(name) == "array<double>"
        }


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def _infer_format(path: str) -> str:
    return FORMAT_BY_SUFFIX.get(posixpath.splitext(path.rstrip("/"))[1], "parquet")


_SERIES_COLUMNS = {
    "series_id": "bigint",
    "dataset": "string",
    "recorded_at": "timestamp",
    "points": "array<float>",
}

SERIES = Table(
    "time_series", "series", _SERIES_COLUMNS, optional=("dataset", "recorded_at")
)
ARRIVALS = Table(
    "new_series", "series", _SERIES_COLUMNS, optional=("dataset", "recorded_at")
)
LOCATED_SERIES = replace(SERIES, located=True)
LOCATED_ARRIVALS = replace(ARRIVALS, located=True)
QUERIES = Table(
    "query_series",
    "queries",
    {
        "query_id": "bigint",
        "submitted_at": "timestamp",
        "dataset": "string",
        "threshold": "decimal(3,2)",
        "top_k": "int",
        "points": "array<float>",
    },
    optional=("submitted_at", "dataset", "threshold", "top_k"),
)
CHANGES = Table(
    "series_changes",
    "changes",
    {
        "change_id": "bigint",
        "series_id": "bigint",
        "op": "string",
        "changed_at": "timestamp",
        "points": "array<float>",
    },
)
READINGS = Table(
    "sensor_readings",
    "readings",
    {
        "reading_id": "bigint",
        "sensor_id": "bigint",
        "read_at": "timestamp",
        "received_at": "timestamp",
        "reading": "float",
    },
)
VECTORS = Table(
    "projection_vectors", "vectors", {"vector_no": "bigint", "weights": "array<float>"}
)
PATTERNS = Table(
    "watch_patterns",
    "patterns",
    {"pattern_id": "bigint", "radius": "double", "points": "array<float>"},
)
PAIRS = Table(
    "series_pairs",
    "pairs",
    {"pair_id": "bigint", "query_id": "bigint", "series_id": "bigint"},
)
LABELS = Table(
    "series_labels", "labels", {"series_id": "bigint", "shape_class": "string"}
)
TEXT_LINES = Table(
    "series_lines",
    "lines",
    {"line_id": "bigint", "file_name": "string", "raw_text": "string"},
)
MANIFEST_LINES = Table(
    "manifest_lines", "manifest", {"line_no": "bigint", "dataset": "string"}
)
