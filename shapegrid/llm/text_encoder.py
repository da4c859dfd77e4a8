"""Encode text with a ``tokenizers`` tokenizer, caching ids per distinct word when that gives the same result."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shapegrid.functions.arrays import to_numpy
from shapegrid.llm.blocks import WordCache

TEXTS_PER_CALL = 64
IDS_TYPE = pa.list_(pa.int32())

# Latin and Cyrillic letters. No Unicode normalisation form composes two of them or changes one based on context.
SEPARATE_LETTERS = "".join(
    filter(str.isalpha, map(chr, (*range(0x250), *range(0x400, 0x500))))
)

# Encoding this text whole and word by word gives the same ids only if whitespace is purely a word delimiter.
WHITESPACE_PROBE = " A  word,\n\nit's\tsplit .\r\n12 3\x0b4\x0cé "


class TextEncoder:
    """Encodes blocks of texts, falling back to whole-text encoding for whitespace-sensitive tokenizers."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task per core, so the library's own threads would only cost memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        letter_map = self._letter_spellings()
        self._letters = frozenset(letter_map)
        self._spellings = str.maketrans(letter_map)
        self._word_ids = (
            WordCache(self._encode_words, IDS_TYPE)
            if self._goes_word_by_word()
            else None
        )
        self._closing_marks = "".join(
            mark for mark in punctuation if self._splits("word", mark)
        )
        self._splits_after: dict[str, bool] = {}
        self._ignores_case = self._lowers_letters()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's end offset."""
        if self._word_ids is None:
            batches = (
                texts.slice(start, TEXTS_PER_CALL).to_pylist()
                for start in range(0, len(texts), TEXTS_PER_CALL)
            )
            ids = pa.concat_arrays(
                [pa.array(self._encode(batch), IDS_TYPE) for batch in batches]
            )
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:]
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        part_ids = self._word_ids(self._halves(dict_encoded.dictionary))
        ids = pa.ListArray.from_arrays(
            part_ids.offsets.to_numpy()[::2], part_ids.flatten()
        ).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )

    def _halves(self, words: pa.Array) -> pa.Array:
        """Split each word into two parts with the same combined ids, so ``Word,`` can reuse ``word`` and ``,``."""
        stems = pc.ascii_rtrim(words, self._closing_marks)
        is_splittable = pc.and_(pc.utf8_is_alpha(stems), self._ends_cleanly(stems))
        normalized = (
            pc.if_else(is_splittable, pc.ascii_lower(words), words)
            if self._ignores_case
            else words
        )
        prefix_lengths = to_numpy(
            pc.binary_length(pc.if_else(is_splittable, stems, words))
        )
        lengths = np.column_stack(
            [prefix_lengths, to_numpy(pc.binary_length(words)) - prefix_lengths]
        )
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
        return pa.StringArray.from_buffers(
            lengths.size, pa.py_buffer(offsets), normalized.buffers()[2]
        )

    def _ends_cleanly(self, stems: pa.Array) -> pa.Array:
        """Check whether the tokenizer splits each stem from trailing punctuation.

        A few letters, such as ``İ``, normalise to end in a combining accent that is grouped with the punctuation.
        """
        last_chars = pc.utf8_slice_codeunits(stems, -1).dictionary_encode()
        letters = last_chars.dictionary.to_pylist()
        for letter in set(letters) - self._splits_after.keys():
            self._splits_after[letter] = self._splits(letter, self._closing_marks[:1])
        return pa.array(
            [self._splits_after[letter] for letter in letters], pa.bool_()
        ).take(last_chars.indices)

    def _encode(self, strings: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words, passing those made of known letters directly to the model, which more than halves their cost."""
        is_known = [word != "" and self._letters.issuperset(word) for word in words]
        fallback_ids = iter(
            self._encode(
                [word for word, known in zip(words, is_known, strict=True) if not known]
            )
        )
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spellings
        return [
            (
                [token.id for token in tokenize(word.translate(translation_table))]
                if known
                else next(fallback_ids)
            )
            for word, known in zip(words, is_known, strict=True)
        ]

    def _pieces(self, text: str) -> list[str]:
        """Normalise and pre-tokenize a text into the strings passed to the model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [normalized]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]
        )

    def _letter_spellings(self) -> dict[str, str]:
        """Map letters to their normalised forms, skipping any that split a word or vary by position."""
        if any(token.isalpha() for token in self._added):
            return {}
        normalized_forms = {
            letter: "".join(self._pieces(letter)) for letter in SEPARATE_LETTERS
        }
        probe = "{0}a{0}{0}a{0}".format
        return {
            letter: form
            for letter, form in normalized_forms.items()
            if form and self._pieces(probe(letter)) == [probe(form)]
        }

    def _goes_word_by_word(self) -> bool:
        text_ids, *ids_per_word = self._encode(
            [WHITESPACE_PROBE, *WHITESPACE_PROBE.split()]
        )
        has_whitespace_token = any(token.split() != [token] for token in self._added)
        return not has_whitespace_token and text_ids == [
            token_id for word_ids in ids_per_word for token_id in word_ids
        ]

    def _splits(self, word: str, mark: str) -> bool:
        """Check whether pre-tokenization splits a word from a trailing punctuation mark."""
        pieces = self._pieces(word + mark)
        return (
            mark not in "".join(self._added)
            and len(pieces) > 1
            and self._pieces(mark) == pieces[-1:]
        )

    def _lowers_letters(self) -> bool:
        normalizer = self._tokenizer.normalizer
        is_lowercasing = (
            normalizer is not None
            and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        )
        return is_lowercasing and not any(token.isalpha() for token in self._added)
