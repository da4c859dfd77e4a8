"""Fill-in-the-middle (FIM) transformation of training texts (Bavarian et al., 2022).

Each text's units are counted, and two split points are sampled from a hash of its id. These set the repeat
counts of a per-row regex, ``(unit{a})(unit{b-a})(rest)``, whose single match captures prefix, middle and suffix.
The quantifiers are possessive, so the regex engine neither backtracks nor recurses, regardless of text length.
Only built-in Spark functions are used, and no shuffle is required.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass
from enum import StrEnum
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.llm.corpus import select_texts

# Part order for each FIM format. The middle comes last so that the model generates it as a continuation.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}
DIGITS_PER_DRAW = 8


class SplitUnit(StrEnum):
    """The granularity at which a text is split. The matches of each pattern cover a text without gaps."""

    WORD = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"
    LINE = r"[^\n]*+\n|[^\n]++"
    CHARACTER = r"(?s:.)"


@dataclass(frozen=True)
class Sentinels:
    """The sentinel tokens that mark the start of each part."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        can_overlap = any(
            b.startswith(a[i:])
            for a, b in product(tokens, tokens)
            for i in range(1, len(a))
        )
        if is_nested or can_overlap:
            raise ValueError(
                f"the sentinels {tokens} could overlap, so that texts could not be restored"
            )

    def occur_in(self, text: Column) -> Column:
        return (
            text.contains(self.prefix)
            | text.contains(self.suffix)
            | text.contains(self.middle)
        )

    def template(self, fim_format: str) -> str:
        """Return the regex replacement string that arranges the captured parts in the given format."""
        return "".join(
            re.sub(r"[\\$]", r"\\\g<0>", getattr(self, part)) + f"${{{part}}}"
            for part in FIM_FORMATS[fim_format]
        )

    def part(self, name: str, output: Column, fim_format: Column) -> Column:
        """Extract the ``prefix``, ``middle`` or ``suffix`` of a transformed text, or null if the format is plain."""
        after_sentinel = F.substring_index(output, getattr(self, name), -1)

        def extract_part(order: tuple[str, ...]) -> Column:
            next_parts = order[order.index(name) + 1 :]
            return (
                F.substring_index(after_sentinel, getattr(self, next_parts[0]), 1)
                if next_parts
                else after_sentinel
            )

        return F.coalesce(
            *(
                F.when(fim_format == fmt, extract_part(order))
                for fmt, order in FIM_FORMATS.items()
            )
        )

    def restore(self, output: Column, fim_format: Column) -> Column:
        """Reconstruct the exact original text from an output in the given format."""
        parts = (
            self.part(name, output, fim_format)
            for name in ("prefix", "middle", "suffix")
        )
        return F.when(fim_format == "plain", output).otherwise(F.concat(*parts))


DEFAULT_SENTINELS = Sentinels()


def fill_in_middle(
    documents: DataFrame,
    percent: int = 50,
    spm_percent: int = 80,
    seed: int = 42,
    unit: SplitUnit = SplitUnit.WORD,
    sentinels: Sentinels = DEFAULT_SENTINELS,
) -> DataFrame:
    """Apply FIM to ``percent`` of the ``(doc_id, text)`` rows, using suffix-first order for ``spm_percent`` of those.

    The result has ``doc_id``, ``n_units``, ``form`` (plain, psm or spm), ``output``, and ``prefix_chars`` and
    ``middle_chars`` in code points, which are null for plain rows. Sampling is deterministic and uses the first four
    eight-digit groups of the hex SHA-256 of ``seed:doc_id``: two for the split points, then one for each percentage.

    Null texts are treated as empty. Texts that are empty or contain a sentinel stay plain; long texts can be split
    anywhere along their full length. Equal split points give an empty middle. A null id hashes only ``seed:``, and
    duplicate rows each get the same result. Empty input gives an empty result; other columns are ignored.
    """
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("percentages must lie between 0 and 100")
    text = F.col("text")
    fim_format = F.col("form")
    output = F.col("output")
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    n_units = F.regexp_count(text, F.lit(unit.value)).cast("bigint")
    with_counts = select_texts(documents).withColumns(
        {"digest": digest, "n_units": n_units}
    )

    def sample_int(draw_index: int, upper_bound: Column | int) -> Column:
        digits = F.substring(
            "digest", draw_index * DIGITS_PER_DRAW + 1, DIGITS_PER_DRAW
        )
        return F.conv(digits, 16, 10).cast("bigint") % upper_bound

    split_points = [
        sample_int(draw_index, F.col("n_units") + 1) for draw_index in (0, 1)
    ]
    is_plain = (text == "") | (sample_int(2, 100) >= percent) | sentinels.occur_in(text)
    sampled_format = (
        F.when(is_plain, "plain")
        .when(sample_int(3, 100) < spm_percent, "spm")
        .otherwise("psm")
    )
    with_splits = with_counts.withColumns(
        {
            "form": sampled_format,
            "first": F.least(*split_points),
            "second": F.greatest(*split_points),
        }
    )

    pattern_template = rf"\A(?<prefix>(?:{unit}){{%s}}+)(?<middle>(?:{unit}){{%s}}+)(?<suffix>(?s:.*+))"
    pattern = F.format_string(
        pattern_template, "first", F.col("second") - F.col("first")
    )
    fim_outputs = (
        F.when(
            fim_format == fmt, F.regexp_replace(text, pattern, sentinels.template(fmt))
        )
        for fmt in FIM_FORMATS
    )
    lengths = (
        F.length(sentinels.part(name, output, fim_format)).cast("bigint")
        for name in ("prefix", "middle")
    )
    result = with_splits.withColumn("output", F.coalesce(*fim_outputs, text))
    return result.select("doc_id", "n_units", "form", "output", *lengths).toDF(
        "doc_id", "n_units", "form", "output", "prefix_chars", "middle_chars"
    )
