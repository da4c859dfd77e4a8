"""Load the input tables from a data directory and prepare them for the queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shapegrid.functions.grid import Grid
from shapegrid.index import GridIndex
from shapegrid.operators.grid_search import GridSearch
from shapegrid.operators.sensors import aggregate_by_minute
from shapegrid.operators.sketching import Encoder, to_postings
from shapegrid.operators.validation import usable
from shapegrid.plans.indexing import build_index, store_sketches
from shapegrid.runtime import new_scratch_path
from shapegrid.sources.store import Store
from shapegrid.sources.tables import (
    LOCATED_SERIES,
    QUERIES,
    READINGS,
    SERIES,
    VECTORS,
    Table,
)


@dataclass
class Inputs:
    spark: SparkSession
    data_dir: str

    def path(self, table: Table) -> str:
        return table.path(self.data_dir)

    def load(self, table: Table) -> DataFrame:
        return table.load(self.spark, self.data_dir)

    def scratch(self, label: str) -> str:
        return new_scratch_path(self.spark, label)

    @cached_property
    def series(self) -> DataFrame:
        return self.load(SERIES)

    @cached_property
    def queries(self) -> DataFrame:
        return self.load(QUERIES)

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder.from_table(self.load(VECTORS))

    @property
    def grid(self) -> Grid:
        return self.encoder.grid

    def usable_series(self) -> DataFrame:
        return usable(self.series)

    def usable_queries(self) -> DataFrame:
        return usable(self.queries, "query_id")

    def members(self) -> DataFrame:
        return self.encoder.members(self.series)

    def probes(self) -> DataFrame:
        return self.encoder.probes(self.queries)

    def postings(self) -> DataFrame:
        return to_postings(self.members(), self.grid, "series_id")

    def search(self) -> GridSearch:
        """Create a grid search over the collection without persisting an index."""
        series_df = self.load(LOCATED_SERIES)
        return GridSearch(self.encoder.members(series_df), series_df, self.grid)

    def minutes(self) -> DataFrame:
        return aggregate_by_minute(self.load(READINGS))

    def stored_index(self) -> GridIndex:
        return build_index(
            self.spark,
            self.path(SERIES),
            self.scratch("index"),
            vectors_path=self.path(VECTORS),
        )

    def stored_sketches(self) -> Store:
        return store_sketches(
            self.spark,
            self.path(SERIES),
            self.scratch("sketches"),
            vectors_path=self.path(VECTORS),
        )
