"""Join helpers that handle data skew, where one key accounts for a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, IntegralType

MAX_BROADCAST_ROWS = 200_000
ROWS_PER_SALT = 10_000
MAX_SALTED_KEYS = 10_000
MAX_SALTS = 10_000


def is_broadcastable(count: int) -> bool:
    """Return whether a narrow DataFrame with ``count`` rows is small enough to broadcast."""
    return count <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow, materialised DataFrame and add a broadcast hint if it is small; otherwise the join shuffles."""
    return F.broadcast(rows) if is_broadcastable(rows.count()) else rows


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join facts to a dimension table with one row per key, salting skewed keys."""
    salted_facts, replicated_dimension = salt_join_inputs(
        facts, dimension, key, key_source
    )
    return salted_facts.join(replicated_dimension, [key, "salt"], how).drop("salt")


def salt_join_inputs(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    key_source: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join on ``key``, each with a ``salt`` column to add to the join key.

    Hot keys are spread over several tasks, and only their dimension rows are replicated. Any other
    key accounts for at most ``1 / MAX_SALTED_KEYS`` of the facts. Detecting hot keys takes a second
    scan of the facts, or a scan of ``key_source``, a cheaper table with the same keys.
    """
    salt_counts = hot_keys(facts if key_source is None else key_source, key)
    return add_salt(facts, salt_counts, key), replicate_per_salt(
        dimension, salt_counts, key
    )


def hot_keys(facts: DataFrame, key: str) -> DataFrame:
    """Return ``(hot_key, salts)`` for up to ``MAX_SALTED_KEYS`` of the most frequent keys."""
    frequent_keys = facts.groupBy(key).count().where(F.col("count") > ROWS_PER_SALT)
    num_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    return (
        frequent_keys.orderBy(F.desc("count"), key)
        .limit(MAX_SALTED_KEYS)
        .select(F.col(key).alias("hot_key"), num_salts.alias("salts"))
    )


def add_salt(facts: DataFrame, salt_counts: DataFrame, key: str) -> DataFrame:
    """Add a ``salt`` column by hashing each row to one of the salts that ``hot_keys`` assigned to its key."""
    scalar_columns = [
        column.name
        for column in facts.schema
        if isinstance(column.dataType, AtomicType)
    ]
    salt = F.pmod(F.xxhash64(*scalar_columns), F.coalesce("salts", F.lit(1)))
    return _with_salt_counts(facts, salt_counts, key).select(
        *facts.columns, salt.alias("salt")
    )


def replicate_per_salt(
    dimension: DataFrame, salt_counts: DataFrame, key: str
) -> DataFrame:
    """Replicate each row once for every salt that ``hot_keys`` assigned to its key."""
    salts = F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1)
    return _with_salt_counts(dimension, salt_counts, key).select(
        *dimension.columns, F.explode(salts).alias("salt")
    )


def _with_salt_counts(rows: DataFrame, salt_counts: DataFrame, key: str) -> DataFrame:
    return rows.join(
        F.broadcast(salt_counts), F.col(key).eqNullSafe(F.col("hot_key")), "left"
    )


def semi_join_history(history: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Return the history rows whose key occurs in a materialised batch.

    A small batch is broadcast to avoid a shuffle, and range filters on its integer keys enable file skipping.
    """
    integer_keys = [
        key for key in keys if isinstance(batch.schema[key].dataType, IntegralType)
    ]
    count, *ranges = batch.agg(
        F.count("*"), *(F.array(F.min(key), F.max(key)) for key in integer_keys)
    ).first()
    for key, (min_value, max_value) in zip(integer_keys, ranges, strict=True):
        history = history.where(F.col(key).between(min_value, max_value))
    batch_keys = batch.select(*keys)
    return history.join(
        F.broadcast(batch_keys) if is_broadcastable(count) else batch_keys,
        list(keys),
        "left_semi",
    )


def anti_join_history(batch: DataFrame, history: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of a materialised batch whose key does not occur in the history.

    Spark cannot broadcast the left side of an anti-join, so the history is first filtered to the
    batch's keys.
    """
    return batch.join(
        semi_join_history(history.select(*keys), batch, *keys).distinct(),
        list(keys),
        "left_anti",
    )
