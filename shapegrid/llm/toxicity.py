"""Toxic passage detection using maximal scoring segments and extreme-value statistics.

1. Each word is scored by its log-odds of occurring in a toxic rather than a clean document, under a Dirichlet
   prior (Monroe, Colaresi and Quinn, 2008). Words without significant evidence get a slightly negative default.
2. A linear scan finds every maximal scoring segment of a text (``segments``).
3. In a clean text of n words, segments of score s or more occur at the rate K n exp(-lambda s), so the maximum
   follows a Gumbel distribution (Karlin and Altschul, 1990). K and lambda are fitted on clean documents and give
   each passage a p-value adjusted for text length.
4. The surprisal of all significant passages is summed, and logistic regression maps it to a probability.

Steps 3 and 4 are fitted on leave-one-out scores, so a training document's label does not leak into its own score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrays import to_numpy
from shapegrid.llm.blocks import (
    Columns,
    map_text_blocks,
    find_run_starts,
    to_list_array,
)
from shapegrid.llm.corpus import select_texts
from shapegrid.llm.segments import find_maximal_segments
from shapegrid.llm.words import Words, alphanumeric, deduplicate_per_text, lookup_sorted
from shapegrid.runtime import materialize

STEM_CHARACTERS = 5
PRIOR_OCCURRENCES = 8.0
MIN_LOG_ODDS = 1.0
MAX_CHANCE_TERMS = 500
MAX_OTHER_SCORE = -0.01
SIGNIFICANCE = 0.05
COUNT_BLOCK_BYTES = 1 << 21

# Limits the size of the broadcast lexicon, which takes 32 bytes per term.
MAX_LEXICON_TERMS = 4_000_000

# Scores are quantized to multiples of this, so sums are exact and independent of the other texts in a block.
SCORE_UNIT = 2.0**-20

# Lexicon views: leave-one-out scores for clean and toxic training documents, and full scores for unseen texts.
LEFT_OUT_CLEAN, LEFT_OUT_TOXIC, UNSEEN = 0, 1, 2

SEGMENTS_SCHEMA = "doc_id bigint, view int, n_words bigint, segments array<struct<start: bigint, end: bigint, score: double>>"


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the words and stems associated with toxicity, with one row of scores per view."""

    terms: np.ndarray
    scores: np.ndarray
    other_score: float

    def segments(self, rows: DataFrame) -> DataFrame:
        """Find the maximal scoring segments of each ``(doc_id, text, view)`` row. Offsets are in code points."""
        scores_with_default = np.column_stack(
            [self.scores, np.full(len(self.scores), self.other_score)]
        )
        broadcast_lexicon = rows.sparkSession.sparkContext.broadcast(
            (self.terms, np.round(scores_with_default / SCORE_UNIT) * SCORE_UNIT)
        )

        def scan_block(block: pa.RecordBatch) -> Columns:
            vocabulary, score_table = broadcast_lexicon.value
            words = Words(pc.utf8_lower(block["text"]), alphanumeric, STEM_CHARACTERS)
            views = to_numpy(block["view"])[words.rows]
            scores = np.maximum(
                *(
                    score_table[views, lookup_sorted(vocabulary, terms)]
                    for terms in _hash_terms(words)
                )
            )
            first, last, totals = _find_segments_per_text(scores, words.rows)
            segments = pa.StructArray.from_arrays(
                [*words.span(first, last), totals], ["start", "end", "score"]
            )
            segment_counts = np.bincount(words.rows[first], minlength=len(block))
            return (
                block["doc_id"],
                block["view"],
                words.counts,
                to_list_array(segments, segment_counts),
            )

        return map_text_blocks(rows, scan_block, SEGMENTS_SCHEMA)


@dataclass(frozen=True)
class ExtremeValueParams:
    """Null model for clean text: ``rate`` segments per word, with exponential score ``decay`` above ``MIN_LOG_ODDS``."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, clean_df: DataFrame) -> ExtremeValueParams:
        """Fit by maximum likelihood, smoothed with one pseudo-segment of decay 1 (the value for true log-odds)."""
        excess = F.aggregate(
            "segments",
            F.lit(0.0),
            lambda acc, segment: acc + segment.score - MIN_LOG_ODDS,
        )
        sums = clean_df.agg(
            F.sum("n_words"), F.sum(F.size("segments")), F.sum(excess)
        ).first()
        n_words, n_segments, total_excess = (value or 0 for value in sums)
        return cls(
            (n_segments + 1) / (n_words + 1), (n_segments + 1) / (total_excess + 1)
        )

    def passages(self) -> Column:
        """Return the significant ``segments``, each with its ``p_value``."""
        with_p_values = F.transform(
            "segments",
            lambda segment: segment.withField("p_value", self._p_value(segment.score)),
        )
        return F.filter(with_p_values, lambda passage: passage.p_value <= SIGNIFICANCE)

    def evidence(self) -> Column:
        """Return ``log1p`` of the total surprisal of significant passages, or of the best segment's if greater."""
        total = F.aggregate(
            self.passages(),
            F.lit(0.0),
            lambda acc, passage: acc - self._log_expected(passage.score),
        )
        best = -F.log(self._p_value(F.array_max(F.col("segments.score"))))
        return F.log1p(F.greatest(total, best))

    def _log_expected(self, score: Column) -> Column:
        return F.log(F.col("n_words") * self.rate) - self.decay * (score - MIN_LOG_ODDS)

    def _p_value(self, score: Column) -> Column:
        return -F.expm1(-F.exp(self._log_expected(score)))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    extremes: ExtremeValueParams
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_labelled: int = 200_000
    ) -> ToxicityModel:
        """Train on up to ``max_labelled`` distinct texts from ``(doc_id, text)``, labelled by ``(doc_id, toxic)``.

        Texts are sampled by hash. Null labels and ids are ignored, and conflicting labels resolve to toxic.
        Without examples of both classes, the model finds no passages and gives every text the same score.
        The lexicon is never truncated: more than ``MAX_LEXICON_TERMS`` significant terms raise ``ValueError``.
        """
        examples = select_texts(documents).join(
            F.broadcast(_sample_training_docs(documents, labels, max_labelled)),
            "doc_id",
        )
        lexicon = _build_lexicon(materialize(_count_terms(examples)))
        segments_df = materialize(lexicon.segments(examples))
        extremes = ExtremeValueParams.fit(
            segments_df.where(F.col("view") == LEFT_OUT_CLEAN)
        )
        histogram = (
            segments_df.groupBy(
                F.round(extremes.evidence(), 2).alias("evidence"), "view"
            )
            .count()
            .toArrow()
        )
        sorted_histogram = histogram.sort_by(
            [("evidence", "ascending"), ("view", "ascending")]
        )
        return cls(
            lexicon,
            extremes,
            *_fit_logistic_regression(*map(to_numpy, sorted_histogram.columns)),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, n_words, passages)`` for each ``(doc_id, text)`` row, without a shuffle.

        ``score`` is the probability that the text is toxic and depends only on the text. ``passages`` lists
        ``(start, end, score, p_value)`` in code points, end exclusive. Null or empty texts get no passages
        and the lowest score; long texts are not truncated. Null ids and duplicate rows are preserved.
        Empty input gives an empty result, and other columns are ignored.
        """
        segments_df = self.lexicon.segments(
            select_texts(documents, F.lit(UNSEEN).alias("view"))
        )
        probability = 1 / (
            1 + F.exp(-self.intercept - self.slope * self.extremes.evidence())
        )
        passages = self.extremes.passages()
        return segments_df.select(
            "doc_id", probability.alias("score"), "n_words", passages.alias("passages")
        )


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return even hashes for words and odd hashes for stems. Stems cover word forms too rare to score."""
    return words.hashes.view(np.int64) & ~1, words.stems.view(np.int64) | 1


def _find_segments_per_text(
    scores: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index, last word index and score of every maximal segment."""
    positive_indices = np.flatnonzero(scores > 0)
    highs = np.cumsum(scores)[positive_indices]
    lows = highs - scores[positive_indices]
    bounds = [
        (start + segment.first, start + segment.last)
        for start, end in pairwise(
            [*find_run_starts(rows[positive_indices]), len(positive_indices)]
        )
        for segment in find_maximal_segments(
            lows[start:end].tolist(), highs[start:end].tolist()
        )
    ]
    first, last = np.array(bounds, np.intp).reshape(-1, 2).T
    return positive_indices[first], positive_indices[last], highs[last] - lows[first]


def _sample_training_docs(
    documents: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Sample ``(doc_id, view)`` for training. Texts are deduplicated, or their rare words would appear significant."""
    typed_labels = labels.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("toxic").cast("int").alias("toxic"),
    )
    doc_labels = (
        typed_labels.dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).cast("int").alias("view"))
    )
    labelled = (
        select_texts(documents)
        .select("doc_id", F.xxhash64("text").alias("text_hash"))
        .join(doc_labels, "doc_id")
    )
    deduplicated = labelled.groupBy("text_hash").agg(
        F.min("doc_id").alias("doc_id"), F.max("view").alias("view")
    )
    sampled = deduplicated.orderBy("text_hash").limit(max_labelled)
    return materialize(sampled.groupBy("doc_id").agg(F.max("view").alias("view")))


def _count_terms(examples: DataFrame) -> DataFrame:
    """Return ``(term, toxic, clean)``, the per-class document frequency of each word and stem."""

    def count_block(block: pa.RecordBatch) -> Columns:
        words = Words(pc.utf8_lower(block["text"]), alphanumeric, STEM_CHARACTERS)
        terms, rows = deduplicate_per_text(
            np.column_stack(_hash_terms(words)).ravel(), np.repeat(words.rows, 2)
        )
        run_starts = find_run_starts(terms)
        toxic_counts = np.add.reduceat(to_numpy(block["view"])[rows], run_starts)
        return (
            terms[run_starts],
            toxic_counts,
            np.diff(run_starts, append=len(terms)) - toxic_counts,
        )

    partial_counts = map_text_blocks(
        examples,
        count_block,
        "term bigint, toxic bigint, clean bigint",
        COUNT_BLOCK_BYTES,
    )
    return partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _build_lexicon(term_counts: DataFrame) -> Lexicon:
    toxic, clean = F.col("toxic"), F.col("clean")
    word_totals = (
        F.sum(F.when(F.col("term") % 2 == 0, count)) for count in (toxic, clean)
    )
    toxic_total, clean_total, n_terms = term_counts.agg(
        *word_totals, F.count("*")
    ).first()
    if not toxic_total or not clean_total:
        return Lexicon(np.empty(0, np.int64), np.empty((3, 0)), MAX_OTHER_SCORE)

    counts_by_view = {
        LEFT_OUT_CLEAN: (toxic, F.greatest(clean - 1, F.lit(0))),
        LEFT_OUT_TOXIC: (F.greatest(toxic - 1, F.lit(0)), clean),
        UNSEEN: (toxic, clean),
    }
    # Multiple-testing correction: lower the significance level to bound the expected number of false positives.
    alpha = min(SIGNIFICANCE, MAX_CHANCE_TERMS / n_terms)
    scores = [
        _log_odds_ratio(*counts, toxic_total, clean_total, alpha).alias(f"view_{view}")
        for view, counts in counts_by_view.items()
    ]
    significant_terms = term_counts.select("term", toxic, clean, *scores).where(
        F.col(f"view_{LEFT_OUT_CLEAN}").isNotNull()
    )
    if (size := significant_terms.count()) > MAX_LEXICON_TERMS:
        raise ValueError(
            f"{size} telling terms are too many to broadcast; lower max_labelled"
        )
    table = significant_terms.toArrow().sort_by("term")

    terms, toxic_counts, clean_counts, *scores_by_view = map(to_numpy, table.columns)
    is_scored_word = (terms % 2 == 0) & ~np.isnan(scores_by_view[UNSEEN])
    other_score = math.log1p(
        -toxic_counts[is_scored_word].sum() / (toxic_total + 1)
    ) - math.log1p(-clean_counts[is_scored_word].sum() / clean_total)
    other_score = min(other_score, MAX_OTHER_SCORE)
    return Lexicon(
        terms, np.nan_to_num(np.array(scores_by_view), nan=other_score), other_score
    )


def _log_odds_ratio(
    toxic: Column, clean: Column, toxic_total: int, clean_total: int, alpha: float
) -> Column:
    """Return a term's log-odds ratio, or null if it is below ``MIN_LOG_ODDS`` or not significant at ``alpha``.

    Significance is based on the likelihood ratio. The prior adds ``PRIOR_OCCURRENCES`` pseudo-counts
    per term, split between the classes in proportion to their sizes.
    """
    toxic_share = toxic_total / (toxic_total + clean_total)

    def log_odds(count: Column, total: int, class_share: float) -> Column:
        prior = PRIOR_OCCURRENCES * class_share
        return F.log((count + prior) / (total - count + prior))

    def log_likelihood_term(count: Column, class_share: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / ((toxic + clean) * class_share))
        ).otherwise(0.0)

    ratio = log_odds(toxic, toxic_total, toxic_share) - log_odds(
        clean, clean_total, 1 - toxic_share
    )
    is_significant = log_likelihood_term(toxic, toxic_share) + log_likelihood_term(
        clean, 1 - toxic_share
    ) >= -math.log(alpha)
    return F.when((ratio >= MIN_LOG_ODDS) & is_significant, ratio)


def _fit_logistic_regression(
    evidence: np.ndarray, toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope using Newton's method.

    Two pseudo-observations, one likely clean and one likely toxic, keep both coefficients finite when
    the classes are perfectly separable or one is missing.
    """
    features = np.column_stack(
        [np.ones(len(evidence) + 2), np.append(evidence, [0.0, 3.0])]
    )
    targets = np.append(toxic, [0.1, 0.9])
    counts = np.append(counts, [1, 1])
    weights = np.zeros(2)
    for _ in range(100):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (targets - predicted)))
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)
