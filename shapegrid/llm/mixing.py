"""Mix data sources to target weights using fixed-size token blocks.

Each source's documents are shuffled with a seed, repeated once per epoch and concatenated into a token
stream that is split into blocks. Blocks are apportioned with the Sainte-Lague (highest quotient) method,
one block per "seat". Seats are assigned to shards in descending quotient order, so the integer quotas of
each shard, and of every prefix of the shard sequence, are close to the weights. A seeded permutation then
maps each seat to a block.

Each source contributes a prefix of its stream: no document repeats until all have been used, and at most
one document per source is truncated. The last block is truncated once the source's target is reached.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrays import create_local_df
from shapegrid.llm.apportionment import allocate_capped_shares
from shapegrid.llm.corpus import select_texts_with_key, sanitized_text
from shapegrid.llm.ordering import with_preceding_sum
from shapegrid.runtime import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_SOURCES = 100_000
SEATS_PER_CHUNK = 4096
MAX_STRIDE = 1 << 20

SOURCES_SCHEMA = (
    "source string, source_no int, source_size bigint, target double, tokens bigint,"
    " blocks bigint, full_blocks bigint, stride bigint, shift bigint"
)

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """A planned data mix. ``sources`` holds each source's target and block count, ``seats`` maps each ``block``
    to a ``shard`` and ``slot``, and ``streams`` holds each document's ``offset`` in its source's token stream.
    """

    sources: DataFrame
    seats: DataFrame
    streams: DataFrame
    block_size: int
    max_epochs: int

    def quotas(self) -> DataFrame:
        """Return the block count per shard and source as ``(shard, source, blocks)``."""
        block_counts = self.seats.groupBy("shard", "source_no").agg(
            F.count("*").alias("blocks")
        )
        quotas_df = block_counts.join(
            F.broadcast(self.sources.select("source_no", "source")), "source_no"
        )
        return quotas_df.select("shard", "source", "blocks")

    def pieces(self) -> DataFrame:
        """Return each block's document spans: ``length`` tokens from token ``start``, at block offset ``place``."""
        return self._pieces().select(
            "shard",
            "slot",
            "place",
            "row_key.doc_id",
            "source",
            "epoch",
            "start",
            "length",
        )

    def documents(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source, row_key)`` for every input row.

        ``taken`` is the number of tokens used, including repeats across epochs.
        """
        join_keys = ["source_no", "offset", "size"]
        tokens_used = (
            self._pieces().groupBy(*join_keys).agg(F.sum("length").alias("taken"))
        )
        usage_df = self.streams.join(tokens_used, join_keys, "left").fillna(
            0, ["taken"]
        )
        return usage_df.select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "row_key",
        )

    def _pieces(self) -> DataFrame:
        block_size = self.block_size
        epochs = F.explode(F.sequence(F.lit(0), F.lit(self.max_epochs - 1)))
        doc_epochs = self.streams.where(F.col("size") > 0).withColumn("epoch", epochs)
        doc_start = F.col("epoch") * F.col("source_size") + F.col("offset")
        doc_end = F.least(doc_start + F.col("size"), "tokens")
        blocks = F.sequence(
            _int_div(doc_start, block_size), _int_div(doc_end - 1, block_size)
        )
        doc_blocks = doc_epochs.where(doc_start < doc_end).withColumn(
            "block", F.explode(blocks)
        )
        low = F.greatest(doc_start, F.col("block") * block_size)
        high = F.least(doc_end, (F.col("block") + 1) * block_size)
        spans = doc_blocks.withColumns(
            {
                "place": low - F.col("block") * block_size,
                "start": low - doc_start,
                "length": high - low,
            }
        )
        # Force a sort-merge join: seats is exploded from a small table, so Spark would underestimate and broadcast it.
        return spans.join(self.seats.hint("merge"), ["source_no", "block"])


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    block_size: int = 2048,
    blocks_per_shard: int = 1024,
    seed: int = 0,
    size: Column | None = None,
) -> MixPlan:
    """Plan a mix of ``(doc_id, text, source)`` rows with a token budget of ``budget_share`` times their total size.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function that receives
    all sources in code point order, nulls last. Each source is capped at ``max_epochs`` times its size, and any
    shortfall is redistributed to the other sources. A source contributes its target, rounded to whole tokens, in
    blocks of ``block_size`` plus at most one partial block. ``size`` is a row's token count and defaults to its
    word count.

    Null or blank texts have size 0 and are never selected; long texts span multiple blocks. A null source is
    treated as its own source, and more than ``MAX_SOURCES`` sources raise an error. Rows with null ids and
    duplicate rows count as separate documents. Quotient ties go to the earlier source. Empty input produces an
    empty mix; extra columns are ignored.
    """
    if min(max_epochs, block_size, blocks_per_shard) < 1 or budget_share < 0:
        raise ValueError(
            "epochs, block size and blocks per shard must be positive, and the budget not negative"
        )
    token_count = (
        F.regexp_count(sanitized_text(), F.lit(WORD)) if size is None else size
    )
    token_count = F.greatest(token_count.cast("bigint"), F.lit(0)).alias("size")
    doc_sizes = materialize(
        select_texts_with_key(
            documents, F.col("source").cast("string").alias("source"), token_count
        ).drop("text")
    )

    names, sizes = _collect_source_sizes(doc_sizes)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if any(weight < 0 for weight in source_weights):
        raise ValueError("weights must not be negative")
    caps = [max_epochs * source_size for source_size in sizes]
    targets = allocate_capped_shares(
        Fraction(str(budget_share)) * sum(sizes),
        [Fraction(weight) for weight in source_weights],
        caps,
    )
    source_rows = [
        (
            name,
            source_no,
            sizes[source_no],
            float(target),
            *_plan_source_blocks(round(target), block_size, seed, name),
        )
        for source_no, (name, target) in enumerate(zip(names, targets, strict=True))
    ]
    sources = create_local_df(documents.sparkSession, SOURCES_SCHEMA, source_rows)
    return MixPlan(
        sources,
        _assign_shard_slots(sources, blocks_per_shard),
        _streams(doc_sizes, sources, seed),
        block_size,
        max_epochs,
    )


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], list[int]]:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    sources = (
        totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"a mix may have at most {MAX_SOURCES} sources")
    return [row.source for row in sources], [row.size for row in sources]


def _plan_source_blocks(
    n_tokens: int, block_size: int, seed: int, source: str | None
) -> tuple[int, ...]:
    """Return a source's token, block and full-block counts, and the stride and shift that permute its full blocks."""
    full_blocks = n_tokens // block_size
    return (
        n_tokens,
        -(-n_tokens // block_size),
        full_blocks,
        *_affine_permutation(full_blocks, seed, source),
    )


def _affine_permutation(
    n_blocks: int, seed: int, source: str | None
) -> tuple[int, int]:
    """Return a stride and shift such that ``(stride * seat + shift) % n_blocks`` is a permutation of the blocks."""
    rng = random.Random(repr((seed, source)))
    stride = rng.randrange(1, MAX_STRIDE)
    while n_blocks and math.gcd(stride, n_blocks) != 1:
        stride += 1
    return stride, rng.randrange(max(n_blocks, 1))


def _assign_shard_slots(sources: DataFrame, blocks_per_shard: int) -> DataFrame:
    """Assign each block to a shard and slot, returning ``(source_no, block, shard, slot)``.

    Seats are generated in bounded chunks so that no single task has to explode a whole source.
    """
    chunk_starts = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1, F.lit(SEATS_PER_CHUNK))
    )
    n_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        sources.where(F.col("blocks") > 0)
        .withColumn("first", chunk_starts)
        .repartition(n_partitions, "source_no", "first")
    )
    chunk_end = F.least(F.col("first") + SEATS_PER_CHUNK, F.col("blocks")) - 1
    seat = F.col("seat")
    full_blocks = F.col("full_blocks")
    seats = chunks.withColumn("seat", F.explode(F.sequence("first", chunk_end))).select(
        "source_no",
        F.when(
            seat < full_blocks, (F.col("stride") * seat + F.col("shift")) % full_blocks
        )
        .otherwise(seat)
        .alias("block"),
        (F.col("target") / (2 * seat + 1)).alias("quotient"),
    )
    ranked_seats = with_preceding_sum(
        seats, [], [F.desc("quotient"), "source_no"], F.lit(1), "turn"
    )
    shard = _int_div(F.col("turn"), blocks_per_shard)
    slot = F.col("turn") % blocks_per_shard
    return ranked_seats.select(
        "source_no", "block", shard.alias("shard"), slot.alias("slot")
    )


def _streams(doc_sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    source_lookup = sources.select(
        F.col("source").alias("known"), "source_no", "source_size", "target", "tokens"
    )
    joined_df = doc_sizes.join(
        F.broadcast(source_lookup), F.col("source").eqNullSafe(F.col("known"))
    ).drop("known")
    order_by = [F.xxhash64(F.lit(seed), "row_key"), "row_key", "size"]
    return materialize(
        with_preceding_sum(joined_df, ["source_no"], order_by, F.col("size"), "offset")
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
