"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each word k-gram is hashed, and the minimum of every w consecutive hashes is selected as a fingerprint.
Two texts that share w + k - 1 consecutive words therefore share a fingerprint at the same offset in them.
Documents are joined to the benchmark on fingerprint, then each candidate is expanded to the surrounding
benchmark windows and verified word for word, so the result is exact. Only built-in Spark functions are used.

Many items may share a window, such as a common instruction. Documents are therefore joined to deduplicated
windows that each reference a *set* of items, and each distinct combination of sets is resolved to ids only once.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.llm.corpus import select_texts_with_key, sanitized_text
from shapegrid.llm.expressions import bound, positions
from shapegrid.operators.joins import (
    broadcast_if_small,
    join_dimension,
    salt_join_inputs,
)
from shapegrid.runtime import materialize

# Matches a run of ASCII letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A packed hash stores the hash in the high bits and the word position in the low bits, so the minimum value
# is the leftmost minimum hash. Positions cannot overflow: a Spark row cannot hold an array of that many words.
POSITION_MASK = (1 << 27) - 1
MAX_BROADCAST_FINGERPRINTS = 2_000_000


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the overlap of each ``(doc_id, text)`` row with a benchmark of ``(item_id, text)`` rows.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. Matching is
    case-insensitive for A-Z. The result has ``doc_id``, ``n_words``, ``n_hit`` (number of words covered by any
    matching window), ``item_ids`` (as sorted strings), ``spans`` (the matched words as ranges of word positions,
    end exclusive), ``contaminated`` and ``row_key``.

    Null or empty texts in either input have no words, and long texts are not truncated. Rows with null ids and
    duplicate rows each get their own result. Item ids are deduplicated; an item with a null id still matches
    words but is omitted from ``item_ids``. An empty benchmark produces no matches, and an empty ``documents``
    produces no rows. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    rows = select_texts_with_key(documents)
    windows = materialize(_build_benchmark_windows(benchmark, window))
    lengths = [row.length for row in windows.select("length").distinct().collect()]
    thresholds = {
        length: _guarantee_threshold(length, window) for length in lengths or [window]
    }

    hits = materialize(
        _find_fingerprint_matches(
            rows, _fingerprint_windows(windows, thresholds), set(thresholds.values())
        )
    )
    candidate_docs = rows.join(
        broadcast_if_small(hits.select("row_key")), "row_key", "left_semi"
    ).join(hits, "row_key")
    candidate_phrases = materialize(
        candidate_docs.select(
            "row_key",
            F.inline(bound(_words(F.col("text")), _extract_candidate_phrases)),
        )
    )
    salted_phrases, salted_windows = salt_join_inputs(
        candidate_phrases.withColumn("place", F.xxhash64("row_key")),
        windows.drop("item_ids"),
        "phrase",
    )
    matches = (
        salted_phrases.join(salted_windows, ["phrase", "length", "salt"])
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set("item_set")).alias("item_sets"),
            _covered_positions(F.collect_set(F.struct("start", "length"))).alias(
                "covered"
            ),
        )
    )
    resolved_matches = _resolve_item_ids(materialize(matches), windows)

    word_counts = rows.select(
        "row_key", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("n_words")
    )
    covered = F.coalesce("covered", F.array().cast("array<int>"))
    return word_counts.join(resolved_matches, "row_key", "left").select(
        "row_key.doc_id",
        "n_words",
        F.size(covered).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        bound(covered, _positions_to_spans).alias("spans"),
        (F.size(covered) > 0).alias("contaminated"),
        "row_key",
    )


def winnow(words: Column, threshold: int) -> Column:
    """Return the distinct packed hashes selected by winnowing, at least one per ``threshold`` consecutive words.

    Bind ``words`` with ``bound`` so that it is evaluated only once.
    """
    gram_size = threshold // 2 + 1
    window_size = threshold - gram_size + 1

    def pack_hash(position: Column) -> Column:
        return (
            F.xxhash64(*_consecutive_elements(words, position, gram_size))
            .bitwiseAND(~POSITION_MASK)
            .bitwiseOR(position.cast("bigint"))
        )

    def sliding_min(hashes: Column) -> Column:
        return F.transform(
            positions(F.size(hashes) - window_size + 1),
            lambda i: F.least(*_consecutive_elements(hashes, i, window_size)),
        )

    packed_hashes = F.transform(positions(F.size(words) - gram_size + 1), pack_hash)
    return (
        packed_hashes
        if window_size == 1
        else F.array_distinct(bound(packed_hashes, sliding_min))
    )


def _consecutive_elements(values: Column, start: Column, count: int) -> list[Column]:
    return [
        F.get(values, start + offset if offset else start) for offset in range(count)
    ]


def _guarantee_threshold(length: int, window: int) -> int:
    """Return the winnowing guarantee threshold for a window of ``length`` words.

    Short items need denser fingerprints. Rounding down to a power of two limits the number of distinct thresholds.
    """
    return window if length == window else 1 << length.bit_length() - 1


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(WORD), 0
    )


def _build_phrase(words: Column, start: Column, length: Column) -> Column:
    return F.concat_ws(
        " ", F.transform(positions(length), lambda offset: F.get(words, start + offset))
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct ``(phrase, length)`` windows with their sorted ``item_ids`` and its digest, ``item_set``."""

    def extract_windows(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(window))
        return F.transform(
            positions(F.when(length > 0, F.size(words) - length + 1)),
            lambda start: F.struct(
                _build_phrase(words, start, length).alias("phrase"),
                length.alias("length"),
            ),
        )

    item_id = F.col("item_id").cast("string").alias("item_id")
    by_window = benchmark.select(
        item_id, F.inline(bound(_words(sanitized_text()), extract_windows))
    ).groupBy("phrase", "length")
    windows = by_window.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return windows.withColumn("item_set", F.md5(F.to_json("item_ids")))


def _resolve_item_ids(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Replace ``item_sets`` with the sorted union of their ``item_ids``. ``matches`` must be materialized."""
    item_sets = windows.select("item_set", "item_ids").dropDuplicates(["item_set"])
    combinations = matches.select(
        "item_sets", F.xxhash64("item_sets").alias("combination")
    ).distinct()
    exploded_sets = join_dimension(
        combinations.withColumn("item_set", F.explode("item_sets")),
        item_sets,
        "item_set",
    )
    merged_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("item_ids")))
    ).alias("item_ids")
    ids_by_combination = exploded_sets.groupBy("item_sets").agg(merged_ids)
    return join_dimension(
        matches.withColumn("place", F.xxhash64("row_key")),
        ids_by_combination,
        "item_sets",
    ).drop("item_sets", "place")


def _fingerprint_windows(windows: DataFrame, thresholds: dict[int, int]) -> DataFrame:
    """Select one fingerprint per window, and collect each fingerprint's distinct ``(offset, length)`` as ``shapes``."""

    def first_packed_hash(words: Column) -> Column:
        cases = (
            F.when(F.col("length") == length, winnow(words, threshold)[0])
            for length, threshold in thresholds.items()
        )
        return F.coalesce(*cases)

    hashed_windows = windows.select(
        "length", bound(F.split("phrase", " "), first_packed_hash).alias("mark")
    )
    shape = F.struct(_unpack_position(F.col("mark")).alias("offset"), "length")
    by_fingerprint = hashed_windows.groupBy(
        _unpack_fingerprint(F.col("mark")).alias("fingerprint")
    )
    fingerprints = materialize(by_fingerprint.agg(F.collect_set(shape).alias("shapes")))
    return (
        F.broadcast(fingerprints)
        if fingerprints.count() <= MAX_BROADCAST_FINGERPRINTS
        else fingerprints
    )


def _find_fingerprint_matches(
    rows: DataFrame, fingerprints: DataFrame, thresholds: set[int]
) -> DataFrame:
    """Return the candidate window locations (``places``) for each document that matches a benchmark fingerprint."""
    packed_hashes = bound(
        _words(F.col("text")),
        lambda words: F.concat(
            *(winnow(words, threshold) for threshold in sorted(thresholds))
        ),
    )
    doc_hashes = rows.select("row_key", F.explode(packed_hashes).alias("mark"))
    hits = doc_hashes.withColumn(
        "fingerprint", _unpack_fingerprint(F.col("mark"))
    ).join(fingerprints, "fingerprint")
    location = F.struct(
        (_unpack_position(F.col("mark")) - F.col("offset")).alias("start"), "length"
    )
    candidates = hits.select("row_key", "mark", F.inline("shapes"))
    return candidates.groupBy("row_key").agg(F.collect_set(location).alias("places"))


def _extract_candidate_phrases(words: Column) -> Column:
    """Add the document's ``phrase`` to each candidate location in ``places``."""
    return F.transform(
        "places",
        lambda location: location.withField(
            "phrase", _build_phrase(words, location.start, location.length)
        ),
    )


def _unpack_fingerprint(packed_hash: Column) -> Column:
    return F.shiftright(packed_hash, POSITION_MASK.bit_length())


def _unpack_position(packed_hash: Column) -> Column:
    return packed_hash.bitwiseAND(POSITION_MASK).cast("int")


def _covered_positions(locations: Column) -> Column:
    position_ranges = F.transform(
        locations,
        lambda location: F.sequence(
            location.start, location.start + location.length - 1
        ),
    )
    return F.sort_array(F.array_distinct(F.flatten(position_ranges)))


def _positions_to_spans(covered: Column) -> Column:
    starts = F.filter(
        covered, lambda position, i: ~F.get(covered, i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        covered, lambda position, i: ~F.get(covered, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
