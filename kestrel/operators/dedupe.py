"""Duplicate handling that stays correct and balanced when one key is very hot.

Keep-one-per-key operators are written as aggregates (``max_by`` over a total order),
not as ranking windows: an aggregate combines map-side, so a key holding a third of all
rows never lands whole in one task, whereas a window partition would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows equal in ``keys`` are exact copies.

    Because such rows are copies, every projection of them is identical too, so a hash
    ``distinct`` of the selected columns gives the same rows as ``dropDuplicates(keys)``
    while planning a hash aggregate instead of a sort-based one (``first`` of a string
    cannot live in the hash aggregate's buffer).
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not selected")
    return df.distinct()


def _order_struct(df: DataFrame, order: Sequence[Column]) -> Column:
    # A 64-bit hash of the whole row follows the ordering columns, so ties between
    # different rows are broken the same way on every run without carrying the row twice.
    return F.struct(*order, F.xxhash64(*[F.col(c) for c in df.columns]).alias("_row_hash"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the greatest ``order`` (compared left to right) for each key.

    Nulls in an ordering column sort lowest, as in struct comparison. Rows tied on every
    ordering column are resolved by a hash of the row, so the result is deterministic.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), _order_struct(df, order))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c)
                                                                        for c in others])


def repeat_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once: ``copies`` rows, ``versions`` distinct full rows."""
    per_row = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    return (per_row.groupBy(*keys)
            .agg(F.sum("_n").alias("copies"), F.count("*").alias("versions"))
            .filter(F.col("copies") > 1))
