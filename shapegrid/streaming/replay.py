"""Replay a stored table into a feed directory to test streaming jobs on historical data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shapegrid.sources.files import WRITE_OPTIONS, HadoopFileSystem, escape_glob


@dataclass(frozen=True)
class Replay:
    """A table split into equal time periods that can be written one at a time to a new directory, ``folder``."""

    rows: DataFrame
    folder: str

    @classmethod
    def of(
        cls, df: DataFrame, time_column: str, num_periods: int, feed_dir: str
    ) -> Replay:
        """Split ``df`` into periods by ``time_column``. Rows with a null timestamp go to the first period."""
        seconds = F.unix_seconds(time_column)
        min_seconds, max_seconds = (
            bound or 0 for bound in df.agg(F.min(seconds), F.max(seconds)).first()
        )
        period = F.floor(
            (seconds - min_seconds) * num_periods / (max_seconds - min_seconds + 1)
        )
        return cls(df.withColumn("period", F.coalesce(period, F.lit(0))), feed_dir)

    @property
    def feed_path(self) -> str:
        return f"{escape_glob(self.folder)}/period-*"

    def deliver(self, period: int, streaming_query: StreamingQuery) -> None:
        """Atomically publish one period's files and block until the streaming query has processed them."""
        staging_path = f"{self.folder}/_staged-{period}"
        self.rows.where(F.col("period") == period).drop("period").write.options(
            **WRITE_OPTIONS
        ).parquet(staging_path)
        HadoopFileSystem(self.rows.sparkSession, staging_path).move(
            staging_path, f"{self.folder}/period-{period}"
        )
        # The first call can return early if a trigger listed the directory just before the files appeared.
        streaming_query.processAllAvailable()
        streaming_query.processAllAvailable()
