"""BM25 top-k search with integer scores, using an inverted index stratified by document length.

BM25 depends on document length only through the length normalizer m. Documents with equal m form a *stratum*,
within which a term's score impact depends only on its frequency. Postings are therefore stored in *runs* of equal
term and frequency, and the impact is computed once per run. The maximum impacts of a query's terms sum to an upper
bound on its score in the stratum. Each query searches its strata in rounds (waves), in descending order of upper
bound, and prunes those that cannot reach its current k-th best score. The result is exact.

Each stratum is partitioned into segments of a few megabytes, and queries are scored against a segment in blocks. No
task has to load an entire stratum or posting list, and each segment emits at most k documents per query.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shapegrid.functions.arrays import arrow_schema, create_local_df, to_batch, to_numpy
from shapegrid.llm.blocks import (
    Columns,
    flatten_lists,
    map_text_blocks,
    concat_ranges,
    find_run_starts,
    to_list_array,
    utf8_bytes,
)
from shapegrid.llm.corpus import (
    select_texts_with_position,
    select_texts,
    sanitized_text,
)
from shapegrid.operators.joins import is_broadcastable, join_dimension
from shapegrid.operators.ranking import top_k_per_group
from shapegrid.runtime import materialize, materialize_as_table, new_scratch_path
from shapegrid.sources.store import Store, publish

# Terms consist of ASCII letters, digits and non-ASCII characters. Defined as a regex and as a UTF-8 byte lookup table.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

SEGMENT_BYTES = 1 << 22
BYTES_PER_ROW = 16
QUERIES_PER_BLOCK = 1024
STRATA_IN_FIRST_WAVE = 8
WAVE_GROWTH = 16

MEASURED_SCHEMA = "doc_id bigint, text string, place bigint, length bigint"
POSTINGS_SCHEMA = "m bigint, segment bigint, term string, tf int, slots array<int>, doc_ids array<bigint>"
MATCH_SCHEMA = "query bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: k1 in tenths and b in percent. Scores are integers, so summation order does not affect them."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def normaliser(self, length: Column, n_documents: int, n_terms: int) -> Column:
        scaled_length = length.cast("decimal(10)") * F.lit(
            self.b_percent * n_documents
        ).cast("decimal(20)")
        return (
            100
            - self.b_percent
            + F.call_function("div", scaled_length, F.lit(max(n_terms, 1)))
        )

    def weight(self, doc_freq: Column, n_documents: int) -> Column:
        return F.floor(1000 * F.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def impact(self, weight: Column, tf: Column, length_norm: Column) -> Column:
        term_freq = tf.cast("bigint")
        return weight * F.call_function(
            "div", 10**9 * term_freq, 1000 * term_freq + self.k1_tenths * length_norm
        )


DEFAULT_SCORING = BM25Params()


@dataclass(frozen=True)
class LexicalIndex:
    """A persisted inverted index. ``strata`` holds the number of ``segments`` for each length normalizer ``m``.

    ``postings`` has one row per run, whose ``slots`` are segment-local document indices. Each segment has one
    additional row with a null term, whose ``doc_ids`` maps those indices to document ids.
    """

    postings: DataFrame
    strata: DataFrame
    n_documents: int
    scoring: BM25Params

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        scoring: BM25Params = DEFAULT_SCORING,
    ) -> LexicalIndex:
        """Index ``(doc_id, text)`` rows and write the index to ``path``, by default a new shared scratch path.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased. Null or
        empty texts have no terms and do not count as documents; long texts are not truncated. Rows with null ids
        and duplicate rows are indexed as separate documents. Empty input gives an index that returns no results;
        other columns are ignored.
        """
        spark = documents.sparkSession
        length = F.col("length")
        text_stats = map_text_blocks(
            select_texts(documents).select("text"),
            _measure,
            "length bigint, bytes bigint",
        )
        aggregations = F.count("*").alias("documents"), F.sum("bytes").alias("bytes")
        length_stats = materialize(
            text_stats.where(length > 0).groupBy("length").agg(*aggregations)
        )
        totals = length_stats.agg(
            F.sum("documents"), F.sum(length * F.col("documents"))
        ).first()
        n_documents, n_terms = (total or 0 for total in totals)

        length_norm = scoring.normaliser(length, n_documents, n_terms).alias("m")
        strata = materialize(
            length_stats.groupBy(length_norm).agg(
                F.ceil(F.sum("bytes") / SEGMENT_BYTES).alias("segments")
            )
        )
        rows = map_text_blocks(
            select_texts_with_position(documents), _with_length, MEASURED_SCHEMA
        )
        segment = F.pmod(F.xxhash64("place"), "segments").alias("segment")
        segmented_docs = _broadcast_or_salted_join(
            rows.where(length > 0).select("*", length_norm), strata, "m"
        ).select("m", segment, "doc_id", "text")
        schema = arrow_schema(POSTINGS_SCHEMA)
        postings = segmented_docs.groupBy("m", "segment").applyInArrow(
            lambda members: _build_segment_postings(members, schema), POSTINGS_SCHEMA
        )

        path = path or new_scratch_path(spark, "lexical-index")
        publish(
            spark,
            path,
            {"postings": postings, "strata": strata},
            n_documents=n_documents,
            scoring=asdict(scoring),
        )
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LexicalIndex:
        store = Store.open(spark, path)
        postings = store.read("postings")
        properties = store.properties
        return cls(
            postings,
            store.read("strata"),
            properties["n_documents"],
            BM25Params(**properties["scoring"]),
        )

    def search(self, queries: DataFrame, k: int = 50) -> DataFrame:
        """Return the top ``k`` documents for each ``(item_id, text)`` query as ``(item_id, rank, doc_id, score)``.

        Only positive scores are returned. Query terms are deduplicated. Null or empty queries return no results,
        and long queries are not truncated. Rows with the same id, including null, are merged into one query with
        all their terms. Ties are broken by ascending ``doc_id``, nulls last. Empty input gives an empty result;
        other columns are ignored.
        """
        if k < 1:
            raise ValueError(f"the number of results must be at least 1, not {k}")
        batch = _QueryBatch.of(queries, self)
        top_k = create_local_df(queries.sparkSession, f"{MATCH_SCHEMA}, rank int", [])
        pending = batch.visits
        strata_limit = STRATA_IN_FIRST_WAVE
        while not pending.isEmpty():
            candidates = top_k.drop("rank").unionByName(
                batch.visit(pending.where(F.col("turn") <= strata_limit), k)
            )
            top_k = materialize(
                top_k_per_group(
                    candidates,
                    k,
                    ["query"],
                    [F.desc("score"), F.asc_nulls_last("doc_id")],
                )
            )
            thresholds = top_k.where(F.col("rank") == k).select(
                "query", F.col("score").alias("bar")
            )
            remaining = (
                pending.where(F.col("turn") > strata_limit)
                .drop("bar")
                .join(thresholds, "query", "left")
                .fillna({"bar": 1})
            )
            pending = materialize(remaining.where(F.col("bound") >= F.col("bar")))
            strata_limit = strata_limit * WAVE_GROWTH
        return top_k.join(batch.items, "query").select(
            "item_id", "rank", "doc_id", "score"
        )


@dataclass(frozen=True)
class _QueryBatch:
    """A batch of queries prepared for searching an index.

    ``items`` holds each query's numeric id (``query``), ``block`` and term ids (``terms``). ``weights`` holds the IDF
    weights of each block's terms, and ``runs`` the postings of those terms. ``visits`` has one row per query and
    stratum, with the score upper bound (``bound``), search order (``turn``) and minimum competitive score (``bar``).
    """

    index: LexicalIndex
    items: DataFrame
    weights: DataFrame
    runs: DataFrame
    visits: DataFrame

    @classmethod
    def of(cls, queries: DataFrame, index: LexicalIndex) -> _QueryBatch:
        tokens = F.regexp_extract_all(
            F.translate(sanitized_text(), ascii_uppercase, ascii_lowercase),
            F.lit(TERM),
            0,
        )
        item_terms = materialize(
            queries.select("item_id", F.explode(tokens).alias("term")).distinct()
        )
        vocabulary = materialize(
            item_terms.select("term")
            .distinct()
            .withColumn("term_no", F.monotonically_increasing_id())
        )
        encoded_items = (
            _broadcast_or_salted_join(item_terms, vocabulary, "term")
            .groupBy("item_id")
            .agg(F.collect_list("term_no").alias("terms"))
        )
        items = materialize(
            encoded_items.withColumn("query", F.monotonically_increasing_id())
        )
        items = items.withColumn(
            "block",
            F.pmod(F.xxhash64("query"), F.lit(items.count() // QUERIES_PER_BLOCK + 1)),
        )
        query_terms = items.select(
            "query", "block", F.explode("terms").alias("term_no")
        )

        runs = materialize_as_table(
            _broadcast_or_salted_join(index.postings, vocabulary, "term").drop(
                "term", "doc_ids"
            )
        )
        aggregations = F.max("tf").alias("tf"), F.sum(F.size("slots")).alias("df")
        term_stats = materialize(runs.groupBy("term_no", "m").agg(*aggregations))
        weight = index.scoring.weight(F.sum("df"), index.n_documents).alias("weight")
        weighted_terms = materialize(
            _broadcast_or_salted_join(
                query_terms,
                materialize(term_stats.groupBy("term_no").agg(weight)),
                "term_no",
            )
        )

        upper_bound = F.sum(
            index.scoring.impact(F.col("weight"), F.col("tf"), F.col("m"))
        ).alias("bound")
        stratum_bounds = (
            join_dimension(weighted_terms, term_stats, "term_no")
            .groupBy("query", "block", "m")
            .agg(upper_bound)
            .where("bound > 0")
        )
        search_order = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("bound"), "m")
        )
        query_strata = materialize(
            stratum_bounds.withColumns(
                {"turn": search_order, "bar": F.lit(1).cast("bigint")}
            )
        )
        return cls(
            index,
            items,
            materialize(weighted_terms.drop("query").distinct()),
            runs,
            query_strata,
        )

    def visit(self, query_strata: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` documents per segment that score at least ``bar``, for each query and stratum."""
        index = self.index
        schema = arrow_schema(MATCH_SCHEMA)
        group_keys = ("block", "m", "segment")
        segment = F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.col("segments") - 1)
        ).alias("segment")
        active_queries = _broadcast_or_salted_join(
            query_strata.join(self.items.select("query", "terms"), "query"),
            index.strata,
            "m",
        )
        query_side = active_queries.select(
            "block", "m", "query", "terms", "bar", segment
        )

        block_strata = materialize(
            query_strata.select(F.struct("block", "m").alias("stop")).distinct()
        )
        weighted_runs = _broadcast_or_salted_join(
            self.runs, self.weights, "term_no"
        ).withColumn("stop", F.struct("block", "m"))
        impact = index.scoring.impact(F.col("weight"), F.col("tf"), F.col("m")).alias(
            "impact"
        )
        runs = _broadcast_or_salted_join(weighted_runs, block_strata, "stop").select(
            *group_keys, "term_no", impact, "slots"
        )
        segment_doc_ids = _broadcast_or_salted_join(
            index.postings.where(F.col("term").isNull()),
            block_strata.select("stop.*"),
            "m",
        )
        index_side = runs.unionByName(
            segment_doc_ids.select(*group_keys, "doc_ids"), allowMissingColumns=True
        )

        def score_segment(query_table: pa.Table, postings_table: pa.Table) -> pa.Table:
            return pa.table(
                to_batch(_top_k_in_segment(query_table, postings_table, k), schema)
            )

        # Re-alias the columns to avoid ambiguous references, since both sides derive from query_strata.
        query_side, index_side = (
            side.toDF(*side.columns).groupBy(*group_keys)
            for side in (query_side, index_side)
        )
        return query_side.cogroup(index_side).applyInArrow(score_segment, MATCH_SCHEMA)


def _broadcast_or_salted_join(
    rows: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Join to a narrow, materialized dimension table, broadcasting it if small and salting hot keys otherwise."""
    return (
        rows.join(F.broadcast(dimension), key)
        if is_broadcastable(dimension.count())
        else join_dimension(rows, dimension, key)
    )


def _find_term_boundaries(block: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' UTF-8 bytes, the interleaved start and end offsets of terms, and the term count per text."""
    data, text_offsets = utf8_bytes(pc.binary_join_element_wise(block, "", " "))
    boundaries = np.flatnonzero(np.diff(IS_TERM_BYTE[data], prepend=False))
    return data, boundaries, np.diff(np.searchsorted(boundaries, text_offsets)) // 2


def _measure(block: pa.RecordBatch) -> Columns:
    return (
        _find_term_boundaries(block["text"])[2],
        pc.binary_length(block["text"]).to_numpy() + BYTES_PER_ROW,
    )


def _with_length(block: pa.RecordBatch) -> Columns:
    return *block.columns, _find_term_boundaries(block["text"])[2]


def _build_segment_postings(members: pa.Table, schema: pa.Schema) -> pa.Table:
    """Build one segment's postings, with slots in ``doc_id`` order and each term's runs by descending frequency."""
    members, n_docs = members.sort_by("doc_id"), len(members)
    data, boundaries, doc_lengths = _find_term_boundaries(
        pc.ascii_lower(members["text"]).combine_chunks()
    )
    offsets = np.append(0, np.cumsum(boundaries[1::2] - boundaries[::2])).astype(
        np.int32
    )
    terms = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[IS_TERM_BYTE[data]])
    )
    encoded_terms = terms.dictionary_encode()
    occurrences = encoded_terms.indices.to_numpy().astype(
        np.int64
    ) * n_docs + np.repeat(np.arange(n_docs), doc_lengths)
    postings, tf = np.unique(occurrences, return_counts=True)
    term_ids, slots = np.divmod(postings, n_docs)
    order = np.argsort(term_ids * (tf.max() + 1) - tf, kind="stable")
    term_ids = term_ids[order]
    slots = slots[order]
    tf = tf[order]
    run_starts = find_run_starts(term_ids, tf)
    runs = {
        "term": encoded_terms.dictionary.take(term_ids[run_starts]),
        "tf": tf[run_starts],
        "slots": to_list_array(slots, np.diff(run_starts, append=len(slots))),
    }
    doc_ids_row = {
        "doc_ids": to_list_array(members["doc_id"].combine_chunks(), [n_docs])
    }
    rows = pa.concat_tables(
        [pa.table(runs), pa.table(doc_ids_row)], promote_options="default"
    )
    key_columns = [pa.repeat(members[name][0], len(rows)) for name in ("m", "segment")]
    return pa.table([*key_columns, *rows.columns], schema.names).cast(schema)


def _top_k_in_segment(
    query_table: pa.Table, postings_table: pa.Table, k: int
) -> Columns:
    """Sum each query's term impacts per document, and return its top ``k`` documents that score at least ``bar``."""
    doc_ids = postings_table["doc_ids"].combine_chunks().flatten()
    runs = postings_table.drop_columns("doc_ids").drop_null().sort_by("term_no")
    term_ids = to_numpy(runs["term_no"])
    impacts = to_numpy(runs["impact"])
    slots = flatten_lists(runs["slots"])
    run_lengths = to_numpy(pc.list_value_length(runs["slots"]))
    impacts = np.repeat(impacts, run_lengths)
    run_offsets = np.append(0, np.cumsum(run_lengths))
    term_starts, term_ends = (
        run_offsets[
            np.searchsorted(term_ids, flatten_lists(query_table["terms"]), side)
        ]
        for side in ("left", "right")
    )

    top_slots, top_scores = [], []
    query_ranges = pairwise(
        [0, *np.cumsum(to_numpy(pc.list_value_length(query_table["terms"])))]
    )
    for (start, end), min_score in zip(
        query_ranges, to_numpy(query_table["bar"]), strict=True
    ):
        posting_indices = concat_ranges(
            term_starts[start:end], term_ends[start:end] - term_starts[start:end]
        )
        scores = np.zeros(len(doc_ids), np.int64)
        np.add.at(scores, slots[posting_indices], impacts[posting_indices])
        candidates = np.flatnonzero(scores >= min_score)
        top_slots.append(candidates[np.argsort(-scores[candidates], kind="stable")[:k]])
        top_scores.append(scores[top_slots[-1]])
    query_ids = np.repeat(to_numpy(query_table["query"]), list(map(len, top_slots)))
    return (
        query_ids,
        doc_ids.take(np.concatenate(top_slots)),
        np.concatenate(top_scores),
    )
