"""Table operators with the semantics of labelled, ordered tables, expressed on DataFrames.

Row order and labels are explicit columns here: every order-dependent operator takes a
total ``order``. Comparisons follow SQL null logic unless an operator says otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import global_ordinal

# Distinct pivot values above which a pivot is refused (each value becomes a column).
MAX_PIVOT_COLUMNS = 1000


def mask_not(mask: Column) -> Column:
    """Negation of a mask where a missing comparison counts as false (so its negation is true)."""
    return ~F.coalesce(mask, F.lit(False))


def mask_where(df: DataFrame, cond: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Keep every row; null out the non-``keep`` columns of rows failing ``cond``."""
    ok = F.coalesce(cond, F.lit(False))
    return df.select(*[F.col(c) if c in keep else F.when(ok, F.col(c)).alias(c) for c in df.columns])


def key_range_slice(df: DataFrame, keys: Sequence[str], lo: Sequence, hi: Sequence) -> DataFrame:
    """Rows whose key tuple lies in [lo, hi], both ends included (tuple order)."""
    k = F.struct(*[F.col(c) for c in keys])
    lo_s = F.struct(*[F.lit(v).alias(c) for c, v in zip(keys, lo)])
    hi_s = F.struct(*[F.lit(v).alias(c) for c, v in zip(keys, hi)])
    return df.filter((k >= lo_s) & (k <= hi_s))


def position_slice(df: DataFrame, order: Sequence[Column], start: int | None = None,
                   stop: int | None = None) -> DataFrame:
    """Rows at positions [start, stop) of ``order`` (0-based, negatives count from the end)."""
    n = df.count() if (start is not None and start < 0) or (stop is not None and stop < 0) else None

    def pos(v, default):
        if v is None:
            return default
        return max(0, n + v) if v < 0 else v

    lo = pos(start, 0)
    hi = pos(stop, None)
    numbered = global_ordinal(df, order, "_pos")
    cond = F.col("_pos") > lo
    if hi is not None:
        cond = cond & (F.col("_pos") <= hi)
    return numbered.filter(cond).drop("_pos")


def drop_duplicates(df: DataFrame, keys: Sequence[str], order: Sequence[str] = (),
                    keep: str | bool = "first") -> DataFrame:
    """One row per key: the first or last in ``order`` (columns ascending, nulls last; the
    rest of the row breaks ties); with ``keep=False`` no member of a repeated key survives.
    Aggregates, so a hot key is combined map-side."""
    keys = list(keys)
    if keep is False:
        singles = df.groupBy(*keys).agg(F.count("*").alias("_n")).filter("_n = 1").drop("_n")
        return df.join(singles, [df[k].eqNullSafe(singles[k]) for k in keys], "left_semi")
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.distinct()
    row = F.struct(*[F.col(c) for c in others])
    ranks = [x for c in order for x in (F.col(c).isNull(), F.col(c))]
    key = F.struct(*ranks, *[F.col(c) for c in df.columns])
    pick = F.min_by(row, key) if keep == "first" else F.max_by(row, key)
    return df.groupBy(*keys).agg(pick.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def pivot_unique(df: DataFrame, index: Sequence[str], columns: str, values: str,
                 column_values: Sequence | None = None) -> DataFrame:
    """Long to wide without aggregation; a repeated (index, column) cell is an error."""
    index = list(index)
    repeated = df.groupBy(*index, columns).count().filter("count > 1").limit(1).count()
    if repeated:
        raise ValueError("pivot_unique: an (index, column) pair occurs more than once")
    if column_values is None:
        found = df.select(columns).distinct().limit(MAX_PIVOT_COLUMNS + 1).collect()
        if len(found) > MAX_PIVOT_COLUMNS:
            raise ValueError(f"more than {MAX_PIVOT_COLUMNS} pivot values")
        column_values = sorted(r[0] for r in found if r[0] is not None)
    return df.groupBy(*index).pivot(columns, list(column_values)).agg(F.first(values))


PIVOT_STATISTICS = {"mean": F.avg, "count": F.count, "min": F.min, "max": F.max}


def pivot_table(df: DataFrame, rows: Sequence[str], columns: Mapping[str, Column], value: str,
                statistics: Sequence[str] = ("mean", "count", "min", "max")) -> DataFrame:
    """One row per row key with a column ``<statistic>_<name>`` for every column key.

    ``columns`` maps a name to what puts a value there, which may test several keys at once. All
    cells come from one aggregate, which combines before the shuffle. Empty cells count 0, their
    other statistics are null; a null row key is a key of its own.
    """
    cells = [PIVOT_STATISTICS[statistic](F.when(inside, F.col(value))).alias(f"{statistic}_{name}")
             for statistic in statistics for name, inside in columns.items()]
    return df.groupBy(*rows).agg(*cells)


def stack(df: DataFrame, ids: Sequence[str], value_cols: Sequence[str], var_name: str = "variable",
          value_name: str = "value") -> DataFrame:
    """Columns to an inner key level, null cells dropped."""
    long = df.unpivot(list(ids), list(value_cols), var_name, value_name)
    return long.filter(F.col(value_name).isNotNull())


def unstack(df: DataFrame, index: Sequence[str], level: str, value: str,
            level_values: Sequence) -> DataFrame:
    """A key level to columns (one per given level value); missing cells are null."""
    return df.groupBy(*index).pivot(level, list(level_values)).agg(F.first(value))


def join_with_suffixes(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Equi-join on ``on``; other columns present on both sides get the suffixes."""
    on = list(on)
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lf = left.select(*[F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns])
    rf = right.select(*[F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns])
    return lf.join(rf, on, how)


def positional_join(left: DataFrame, right: DataFrame, left_order: Sequence[Column],
                    right_order: Sequence[Column], how: str = "left") -> DataFrame:
    """Align two tables row by row in their given orders (``full`` keeps all rows of both).

    The result carries ``row``, the 1-based position the two rows share.
    """
    lo = global_ordinal(left, left_order, "row")
    ro = global_ordinal(right, right_order, "row")
    return lo.join(ro, "row", how)


def map_lookup(col: str | Column, mapping: Mapping, null_value=None) -> Column:
    """Translate through a dictionary; unmatched values give null, a null key maps to
    ``null_value``. The dictionary becomes a literal map inside the expression."""
    c = F.col(col) if isinstance(col, str) else col
    items = [x for k, v in mapping.items() if k is not None for x in (F.lit(k), F.lit(v))]
    looked = F.try_element_at(F.create_map(*items), c) if items else F.lit(None)
    return F.when(c.isNull(), F.lit(null_value)).otherwise(looked)


def row_totals(df: DataFrame, cols: Sequence[str], name: str = "total") -> DataFrame:
    """Sum across columns, nulls skipped (all-null rows total 0)."""
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in cols), F.lit(0))
    return df.withColumn(name, total)


def count_distinct(df: DataFrame, col: str, dropna: bool = True) -> int:
    """Distinct values of a column, with null counted as one value when ``dropna`` is false."""
    r = df.agg(F.count_distinct(col).alias("d"), F.count_if(F.col(col).isNull()).alias("n")).first()
    return r.d + (0 if dropna or r.n == 0 else 1)


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows; columns the rows omit are null."""
    return table.unionByName(rows.select(*[c for c in rows.columns if c in table.columns]),
                             allowMissingColumns=True)


def update_from(target: DataFrame, source: DataFrame, key: Sequence[str],
                assignments: Mapping[str, str]) -> DataFrame:
    """Set target columns from a joined source (unique by ``key``); unmatched rows unchanged.

    ``assignments`` maps a target column to a source column. A matched row takes the
    source value even when it is null.
    """
    key = list(key)
    src = source.select(*key, *[F.col(s).alias(f"_src_{t}") for t, s in assignments.items()]).withColumn(
        "_matched", F.lit(True))
    joined = target.join(src, key, "left")
    cols = [F.when(F.col("_matched").isNotNull(), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
            if c in assignments else F.col(c) for c in target.columns]
    return joined.select(*cols)
