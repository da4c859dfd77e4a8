"""Count tokens for a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds the vocabulary matches in a word, and a Viterbi forward pass
tracks the best score and its piece count, with no lattice or backtracking. Counts match the
``tokenizers`` library's Unigram model with the Metaspace
pre-tokenizer:

- Spaces are replaced with ``▁``, one is prepended to the text, and each starts a new word.
- Scores are summed in double precision. Ties go to the path with the longest final piece.
- An out-of-vocabulary character scores 10 below the lowest-scoring piece. With byte fallback it counts
  as one token per UTF-8 byte; otherwise consecutive unknown characters count as one token.

As in SentencePiece, special pieces such as ``<s>`` are treated as ordinary characters in the input text.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from shapegrid.llm.blocks import (
    CACHED_BLOCK_BYTES,
    Columns,
    WordCache,
    map_text_blocks,
    cache_per_worker,
)
from shapegrid.llm.corpus import select_texts

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores, which are log-probabilities or any other additive measure."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load the non-special pieces and their scores from a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        return cls(scores, any(map(model.is_byte, ids)))


class PieceCounter:
    """Counts the pieces in the highest-scoring segmentation of a word."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, True))
        self._automaton.make_automaton()

    def count(self, word: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(word)
        piece_counts = [0] * len(best_scores)
        unknown_ends = set()
        for last_index, (length, score, is_piece) in self._matches(word):
            end = last_index + 1
            start = end - length
            if (path_score := best_scores[start] + score) > best_scores[end]:
                best_scores[end] = path_score
                if is_piece:
                    piece_counts[end] = piece_counts[start] + 1
                else:
                    increment = (
                        len(word[last_index].encode())
                        if self._byte_fallback
                        else start not in unknown_ends
                    )
                    piece_counts[end] = piece_counts[start] + increment
                    unknown_ends.add(end)
        return piece_counts[-1]

    def _matches(self, word: str) -> Iterable[tuple[int, tuple[int, float, bool]]]:
        """Return piece and unknown-character matches ordered by end index, then longest first for tie-breaking."""
        matches = self._automaton.iter(word) if len(self._automaton) else ()
        if self._characters.issuperset(word):
            return matches
        unknown_entry = (1, self._unknown_score, False)
        unknown_matches = (
            (i, unknown_entry)
            for i, character in enumerate(word)
            if character not in self._characters
        )
        return heapq.merge(matches, unknown_matches, key=itemgetter(0))


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(doc_id, n_tokens)`` for each ``(doc_id, text)`` row, without a shuffle.

    Null and empty texts have 0 tokens, and long texts are not truncated. Null ids and duplicate rows
    are preserved. Empty input returns an empty DataFrame; extra columns are ignored.
    """

    def build_cached_counter(counter_args: tuple[dict[str, float], bool]) -> WordCache:
        counter = PieceCounter(*counter_args)
        return WordCache(
            lambda words: [counter.count(WORD_START + word) for word in words],
            pa.int32(),
        )

    counter_args = (dict(vocabulary.scores), vocabulary.byte_fallback)
    get_counter = cache_per_worker(
        documents.sparkSession, counter_args, build_cached_counter
    )

    def count_block(block: pa.RecordBatch) -> Columns:
        texts = pc.replace_substring(block["text"], WORD_START, " ")
        words = pc.split_pattern(texts, " ")
        counts = get_counter()(words.flatten()).to_numpy().astype(np.int64)
        start_offsets = words.offsets.to_numpy()[:-1]
        # A leading space or empty text produces an empty first word, which must not be counted.
        counts[start_offsets] *= (
            pc.binary_length(pc.list_element(words, 0)).to_numpy() > 0
        )
        return block["doc_id"], np.add.reduceat(counts, start_offsets)

    return map_text_blocks(
        select_texts(documents),
        count_block,
        "doc_id bigint, n_tokens bigint",
        CACHED_BLOCK_BYTES,
    )
