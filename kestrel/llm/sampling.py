"""Bounded, repeatable samples of labelled rows to train on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLITS = 1 << 30


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows, each key equally likely, the same ones on every run.

    The rows are counted without reading their other columns, then thinned by a hash of
    the key, so the scan drops the others before anything is shuffled.
    """
    total = rows.select(key).count()
    if total <= max_rows:
        return rows
    share = int(SPLITS * max_rows / total)
    return rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(SPLITS)) < share).limit(max_rows)
