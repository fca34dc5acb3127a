"""Rule expressions: waterfalls, bands, Y/N flags, flag normalisers, positional slot picks.

All of them build one Column from built-in functions; nothing runs in Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _v(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def waterfall(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """First rule whose condition holds gives the value (a chained ``CASE WHEN``); else ``default``."""
    if not rules:
        return _v(default)
    expr = F.when(rules[0][0], _v(rules[0][1]))
    for cond, value in rules[1:]:
        expr = expr.when(cond, _v(value))
    return expr.otherwise(_v(default)) if default is not None else expr


def band(c: Column | str, edges: Sequence[float], labels: Sequence[object]) -> Column:
    """Band a number: ``<= edges[0]`` -> labels[0], ..., above the last edge -> labels[-1]; null stays null."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    col = _c(c)
    rules = [(col <= e, lab) for e, lab in zip(edges, labels[:-1])]
    return F.when(col.isNull(), F.lit(None)).otherwise(waterfall(rules + [(F.lit(True), labels[-1])]))


def yn(cond: Column) -> Column:
    """'Y' when the condition holds, 'N' when it is false or null."""
    return F.when(cond, F.lit("Y")).otherwise(F.lit("N"))


def plain_number(c: Column | str) -> Column:
    """The number that a text of digits, with an optional sign, point and exponent, stands for; null for any other text."""
    s = _c(c).cast("string")
    return F.when(s.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), s.try_cast("double"))


def yn_flag(c: Column | str) -> Column:
    """Normalise a flag written as text in many forms to 'Y' / 'N' / null.

    'Y' when the text reads as a number equal to 1 or lower-cases to 'true'; 'N' when it reads as a number equal
    to 0 or lower-cases to 'false'; null otherwise.  White space is not trimmed.
    """
    s = _c(c).cast("string")
    num = plain_number(s)
    low = F.lower(s)
    return (F.when((num == 1) | (low == "true"), F.lit("Y"))
            .when((num == 0) | (low == "false"), F.lit("N")))


def delta_text(a: Column | str, b: Column | str) -> Column:
    """Difference of two numbers as text; null when either is null."""
    return (_c(a) - _c(b)).cast("string")


def allowed_pairs(a: Column | str, b: Column | str, pairs: Iterable[tuple[str, str]]) -> Column:
    """(a, b) is one of the listed pairs, compared exactly."""
    cond = F.lit(False)
    for x, y in pairs:
        cond = cond | ((_c(a) == x) & (_c(b) == y))
    return cond


def slot_pick(roles: Column | str, values: Column | str, role: str) -> Column:
    """Value in the first slot whose role equals ``role`` exactly; null when no slot matches.

    ``roles`` and ``values`` are parallel arrays; a missing value at that position gives null.
    """
    pos = F.array_position(_c(roles), role)
    return F.when(pos > 0, F.try_element_at(_c(values), pos.cast("int")))


def in_any(c: Column | str, array: Column | str) -> Column:
    """True when ``c`` is not null and equals an element of the array; false otherwise."""
    return F.coalesce(_c(c).isNotNull() & F.array_contains(_c(array), _c(c)), F.lit(False))


def discrepancy(level: Column | str, status: Column | str) -> Column:
    """'Y' when a watch level and a default status disagree: level 3 with 'ND', or a level other than 3 with 'D'."""
    lv, st = _c(level), _c(status)
    return yn(((lv == 3) & (st == "ND")) | (lv.isNotNull() & (lv != 3) & (st == "D")))
