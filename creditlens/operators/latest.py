"""Latest-row and top-k selection.

``top_ranked`` keeps, per key, the rows ranked first under a multi-column order, ties kept -- the semantics of
``RANK() OVER (PARTITION BY keys ORDER BY ...) = 1``.  Two plans are offered:

* ``method="aggregate"`` (default): the order columns are encoded into one "larger is better" struct, the best
  struct per key is found with a ``groupBy`` (partial aggregation on the map side, so a key holding a large share
  of the rows costs no more than any other), and the rows equal to it are joined back on key *and* order values.
  Because the join key includes the order values, the rows of a hot key spread over many shuffle partitions; if
  the per-key result is small, adaptive execution turns the join into a broadcast join after measuring it.
* ``method="window"``: the classic ``rank()`` window; one shuffle and sort, but all rows of one key land in one
  task.

``top_one`` keeps exactly one row per key (``ROW_NUMBER() = 1``) with a single aggregation (``max`` of a struct
that carries the whole row), again skew-proof.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, NumericType, TimestampNTZType, TimestampType


@dataclass(frozen=True)
class Order:
    """One sort key: ``col`` descending or ascending, with nulls placed first or last in that order.

    The defaults follow Spark SQL: nulls last for descending, nulls first for ascending.
    """

    col: str | Column
    desc: bool = True
    nulls_first: bool | None = None

    @property
    def nulls_are_first(self) -> bool:
        return (not self.desc) if self.nulls_first is None else self.nulls_first


def desc(c, nulls_first=None) -> Order:
    return Order(c, True, nulls_first)


def asc(c, nulls_first=None) -> Order:
    return Order(c, False, nulls_first)


def _expr(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _negate(df: DataFrame, c: Column, name: str) -> Column:
    """Order-reversing image of a numeric, date or timestamp column."""
    dtype = df.select(c.alias(name)).schema[name].dataType
    if isinstance(dtype, IntegralType):
        return -c.cast("long")
    if isinstance(dtype, NumericType):
        return -c.cast("double")
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    raise TypeError(f"ascending order on {dtype} needs method='window'")


def _encode(df: DataFrame, order: Sequence[Order], prefix: str) -> dict[str, Column]:
    """Columns whose lexicographic maximum (nulls lowest) is the first row under ``order``."""
    out: dict[str, Column] = {}
    for i, o in enumerate(order):
        c = _expr(o.col)
        value = c if o.desc else _negate(df, c, f"{prefix}probe")
        # nulls placement: struct ordering puts null lowest, i.e. last under "larger is better".
        if o.nulls_are_first:
            out[f"{prefix}{i}n"] = c.isNull()
        out[f"{prefix}{i}"] = value
    return out


def _window_order(order: Sequence[Order]) -> list[Column]:
    cols = []
    for o in order:
        c = _expr(o.col)
        if o.desc:
            cols.append(c.desc_nulls_first() if o.nulls_are_first else c.desc_nulls_last())
        else:
            cols.append(c.asc_nulls_first() if o.nulls_are_first else c.asc_nulls_last())
    return cols


def top_ranked(df: DataFrame, keys: Sequence[str], order: Sequence[Order], method: str = "aggregate") -> DataFrame:
    """Rows ranked first per ``keys`` under ``order``; all tied rows stay (``rank() = 1``)."""
    keys = list(keys)
    if method == "window":
        w = Window.partitionBy(*keys).orderBy(*_window_order(order))
        return df.withColumn("__rk", F.rank().over(w)).where("__rk = 1").drop("__rk")
    enc = _encode(df, order, "__o")
    names = list(enc)
    tagged = df.withColumns(enc)
    best = (tagged.groupBy(*keys)
            .agg(F.max(F.struct(*[F.col(n) for n in names])).alias("__best"))
            .select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
                    *[F.col(f"__best.{n}").alias(f"__b{n}") for n in names]))
    cond = [tagged[k].eqNullSafe(best[f"__k{i}"]) for i, k in enumerate(keys)]
    cond += [tagged[n].eqNullSafe(best[f"__b{n}"]) for n in names]
    return tagged.join(best, cond, "left_semi").drop(*names)


def top_one(df: DataFrame, keys: Sequence[str], order: Sequence[Order]) -> DataFrame:
    """Exactly one row per ``keys``: the first under ``order`` (add a unique tiebreak to make it deterministic)."""
    keys = list(keys)
    enc = _encode(df, order, "__o")
    names = list(enc)
    payload = [c for c in df.columns if c not in keys]
    tagged = df.withColumns(enc)
    best = tagged.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(n) for n in names], *[F.col(c) for c in payload])).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload]).select(*df.columns)


def keep_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rows whose ``col`` equals the maximum of their key group; ties kept, null maxima keep nothing."""
    return top_ranked(df.where(F.col(col).isNotNull()), keys, [desc(col)])


def latest_by_id(df: DataFrame, keys: Sequence[str], id_col: str = "id", where: Column | None = None) -> DataFrame:
    """One row per key: the row with the largest ``id_col`` among rows meeting ``where``."""
    src = df if where is None else df.where(where)
    return top_one(src, keys, [desc(id_col)])
