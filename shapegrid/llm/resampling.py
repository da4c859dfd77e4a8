"""Select documents similar to a target corpus using importance resampling (DSIR; Xie et al., 2023).

The target and raw corpora each get a bag-of-features model over hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights
and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrays import to_numpy
from shapegrid.functions.hashing import scramble
from shapegrid.llm.blocks import BLOCK_BYTES, Columns, map_text_blocks, iter_text_blocks
from shapegrid.llm.corpus import (
    ROW_KEY_TYPE,
    select_texts_with_key,
    select_texts,
    sanitized_text,
)
from shapegrid.llm.ordering import with_preceding_sum
from shapegrid.llm.words import Words, alphanumeric_or_symbols
from shapegrid.runtime import materialize

HOLDOUT_MODULUS = 4
GOOD_TAIL_FRACTION = 0.01
BAD_TAIL_FRACTION = 0.05

WEIGHTS_SCHEMA = f"row_key {ROW_KEY_TYPE}, n_features bigint, log_weight double"


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings for unigrams and bigrams of words and symbol runs.

    ``buckets`` is the number of hash buckets. With ``mark_stutters``, a word equal to the one two positions earlier
    is replaced by a shared sentinel token. Otherwise, repeated words would be indistinguishable from ordinary ones.
    """

    buckets: int = 10_000
    mark_stutters: bool = True

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash bucket and row index of every feature in ``texts``."""
        words = Words(pc.utf8_lower(texts), alphanumeric_or_symbols)
        hashes, rows = words.hashes, words.rows
        if self.mark_stutters:
            hashes[2:][(hashes[2:] == hashes[:-2]) & (rows[2:] == rows[:-2])] = 0
        same_row = rows[1:] == rows[:-1]
        hashes = np.append(
            hashes, scramble(hashes[:-1], hashes[1:] + np.uint64(1))[same_row]
        )
        return (hashes % np.uint64(self.buckets)).astype(np.intp), np.append(
            rows, rows[1:][same_row]
        )


DEFAULT_FEATURE_CONFIG = FeatureConfig()


def count_features(documents: DataFrame, features: FeatureConfig) -> np.ndarray:
    """Count features per hash bucket across all documents. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            counts += np.bincount(
                features.of(block["text"])[0], minlength=features.buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = documents.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(features.buckets)
    counts[to_numpy(totals["bucket"])] = to_numpy(totals["count"])
    return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios of the target corpus to the raw corpus."""

    features: FeatureConfig
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        target: DataFrame,
        features: FeatureConfig = DEFAULT_FEATURE_CONFIG,
        smoothing: float = 10.0,
    ) -> ImportanceModel:
        """Fit the model from feature counts over the ``text`` column of both DataFrames.

        Both distributions get the same additive smoothing, equivalent to ``smoothing`` target
        features per bucket, so a bucket with too little target data has a ratio near 1.
        If either corpus has no text, all ratios are 1.
        """
        target_counts = count_features(target, features)
        raw_counts = count_features(raw, features)
        expected_counts = (
            raw_counts * target_counts.sum() / raw_counts.sum()
            if raw_counts.any()
            else target_counts
        )
        return cls(
            features,
            np.log(target_counts + smoothing) - np.log(expected_counts + smoothing),
        )

    def weigh(self, documents: DataFrame, damping: float = 0.0) -> DataFrame:
        """Return ``(row_key, n_features, log_weight)`` for every row of ``(doc_id, text)``.

        The log weight is the text's log likelihood ratio divided by ``1 + damping * n_features``. The undamped
        ratio grows with document length, so length would dominate quality; damping makes it saturate instead.
        """
        features = self.features
        log_ratios = self.log_ratios

        def compute_block_weights(block: pa.RecordBatch) -> Columns:
            buckets, rows = features.of(block["text"])
            counts = np.bincount(rows, minlength=len(block))
            log_ratio_sums = np.bincount(
                rows, log_ratios[buckets], minlength=len(block)
            )
            return block["row_key"], counts, log_ratio_sums / (1 + damping * counts)

        return map_text_blocks(
            select_texts_with_key(documents), compute_block_weights, WEIGHTS_SCHEMA
        )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``sample_key``, its 1-based ``rank`` and ``selected`` to a materialised DataFrame of weights.

    The noise comes from a hash of the row key, so task retries are deterministic. Texts without features rank last.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key"), 12) + 0.5
    ) / 2.0**52
    perturbed = weights.withColumn(
        "sample_key", F.col("log_weight") - F.log(-F.log(uniform))
    )
    order_by = [F.col("n_features") == 0, F.desc("sample_key"), "row_key"]
    ranked = with_preceding_sum(perturbed, [], order_by, F.lit(1), "rank")
    return ranked.withColumns(
        {"rank": F.col("rank") + 1, "selected": F.col("rank") < k}
    )


def select_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labelled: int = 200_000,
    seed: int = 0,
    features: FeatureConfig = DEFAULT_FEATURE_CONFIG,
    damping: float = 1 / 512,
) -> DataFrame:
    """Resample ``(doc_id, text)`` towards the documents labelled 1 (good) in ``(doc_id, quality)``.

    A quarter of the good documents are held out, and the target set is a hash-based sample of at most
    ``max_labelled`` of the rest. The raw model is fitted on all documents. By default, ``k`` is the number of
    documents at or above a weight threshold separating held-out good documents from bad ones, so nearly all good
    ones are sampled. Returns ``doc_id``, ``log_weight``, ``sample_key``, ``rank``, ``selected`` and ``row_key`` for
    every row. ``damping`` is passed to ``ImportanceModel.weigh``; 0 gives undamped likelihood ratios.

    Null or blank texts get log weight 0, rank last and do not count towards the default ``k``. Long texts are not
    truncated. Null labels are ignored, and conflicting labels resolve to the minimum. If either label class is
    missing, the default ``k`` selects every non-blank text. Null ids are scored like any other row. Duplicate rows
    get the same key and consecutive ranks, so the top-k cutoff may split them; other ties are broken by lowest id.
    Empty input gives an empty result; extra columns are ignored.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("quality").cast("int").alias("good"),
    )
    doc_labels = (
        typed_labels.dropna().groupBy("doc_id").agg((F.min("good") > 0).alias("good"))
    )
    is_target = F.col("good") & (F.xxhash64("doc_id") % HOLDOUT_MODULUS != 0)
    target_ids = materialize(
        doc_labels.where(is_target)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
        .select("doc_id")
    )
    target = select_texts(documents).join(
        F.broadcast(target_ids), "doc_id", "left_semi"
    )
    weights = materialize(
        ImportanceModel.fit(documents, target, features).weigh(documents, damping)
    )
    if k is None:
        non_blank = weights.where(F.col("n_features") > 0)
        k = non_blank.where(
            F.col("log_weight")
            >= _find_weight_threshold(non_blank, doc_labels.where(~is_target))
        ).count()
    ranked = gumbel_top_k(weights, k, seed)
    return ranked.select(
        "row_key.doc_id", "log_weight", "sample_key", "rank", "selected", "row_key"
    )


def _find_weight_threshold(weights: DataFrame, labels: DataFrame) -> float:
    """Return the midpoint of the good lower tail and bad upper tail, or the good tail's weight if they overlap."""
    labelled = weights.select("row_key.doc_id", "log_weight").join(labels, "doc_id")
    is_good = F.col("good")
    weight = F.col("log_weight")
    good_lower, bad_upper = labelled.agg(
        F.percentile_approx(F.when(is_good, weight), GOOD_TAIL_FRACTION),
        F.percentile_approx(F.when(~is_good, weight), 1 - BAD_TAIL_FRACTION),
    ).first()
    return (
        -np.inf
        if good_lower is None or bad_upper is None
        else min(good_lower, (good_lower + bad_upper) / 2)
    )
