"""Calendar and snapshot-key arithmetic as Column expressions.

Snapshot keys are text: ``yyyyMMdd`` followed by ``0000`` for a daily snapshot or ``0001`` for a month-end one.
All helpers stay JVM-side (built-in functions only) so they fuse into whole-stage code generation.
``weekday`` numbers Monday 0 .. Sunday 6.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAILY = "0000"
MONTH_END = "0001"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_key(yymmdd: Column | str) -> Column:
    """Scheduler date ``yyMMdd`` to a daily key ``20yyMMdd0000``."""
    return F.concat(F.lit("20"), _c(yymmdd), F.lit(DAILY))


def key_to_date(key: Column | str) -> Column:
    """Date of a snapshot key (its first eight characters)."""
    return F.to_date(F.substring(_c(key), 1, 8), "yyyyMMdd")


def date_key(d: Column | str, suffix: str = DAILY) -> Column:
    """Date to snapshot key: ``yyyyMMdd`` + suffix."""
    return F.concat(F.date_format(_c(d), "yyyyMMdd"), F.lit(suffix))


def prev_business_day(d: Column | str) -> Column:
    """Previous business day: Monday goes back 3 days, Sunday 2, any other day 1."""
    wd = F.weekday(_c(d))
    return F.date_sub(_c(d), F.when(wd == 0, 3).when(wd == 6, 2).otherwise(1))


def roll_back_weekend(d: Column | str) -> Column:
    """Saturday and Sunday move back to the Friday before; weekdays stay."""
    return F.date_sub(_c(d), F.greatest(F.weekday(_c(d)) - 4, F.lit(0)))


def week_friday(d: Column | str) -> Column:
    """Monday to Thursday map to the previous Friday; Friday to Sunday stay."""
    wd = F.weekday(_c(d))
    return F.when(wd < 4, F.date_sub(_c(d), wd + 3)).otherwise(_c(d))


def month_end_back(d: Column | str, n: int = 1) -> Column:
    """Last calendar day of the month ``n`` months before the date's month."""
    return F.last_day(F.add_months(_c(d), -n))


def last_work_day(d: Column | str) -> Column:
    """Last weekday of the date's month."""
    return roll_back_weekend(F.last_day(_c(d)))


def year_ago_key(key: Column | str) -> Column:
    """Key twelve months before (month-end clamped), moved off a weekend, as a daily key."""
    return date_key(roll_back_weekend(F.add_months(key_to_date(key), -12)))


def within_days(c: Column | str, asof: Column | str | _dt.date, n: int) -> Column:
    """``c`` is on or after ``asof`` minus ``n`` days (later dates count too; null never does)."""
    a = F.lit(asof) if isinstance(asof, _dt.date) else _c(asof)
    return _c(c) >= F.date_sub(a, n)


def since_key(asof: Column | str | _dt.date, n: int) -> Column:
    """``asof`` minus ``n`` days written ``yyyyMMdd`` (a lower bound on text day keys)."""
    a = F.lit(asof) if isinstance(asof, _dt.date) else _c(asof)
    return F.date_format(F.date_sub(a, n), "yyyyMMdd")


# Driver-side forms of the same rules, used only to turn a run parameter (a date) into literal keys so the scans
# can prune on them.  They never touch data.

def to_date(value: str | _dt.date) -> _dt.date:
    """Parse ``yyyy-MM-dd``, ``yyyyMMdd`` or a snapshot key to a date."""
    if isinstance(value, _dt.date):
        return value
    s = value.strip()
    if "-" in s:
        return _dt.date.fromisoformat(s[:10])
    return _dt.datetime.strptime(s[:8], "%Y%m%d").date()


def py_date_key(d: _dt.date, suffix: str = DAILY) -> str:
    return d.strftime("%Y%m%d") + suffix


def py_last_day(d: _dt.date) -> _dt.date:
    nxt = _dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return nxt - _dt.timedelta(days=1)


def py_add_months(d: _dt.date, n: int) -> _dt.date:
    y, m0 = divmod(d.year * 12 + d.month - 1 + n, 12)
    last = py_last_day(_dt.date(y, m0 + 1, 1))
    return _dt.date(y, m0 + 1, min(d.day, last.day))


def py_roll_back_weekend(d: _dt.date) -> _dt.date:
    return d - _dt.timedelta(days=max(d.weekday() - 4, 0))


def month_end_keys(run_date: str | _dt.date) -> tuple[str, str]:
    """Keys a monthly job reads for the month before the run date.

    Returns ``(base_key, exposure_key)``: the last weekday of the previous month as a daily key and as a month-end
    key, the two kinds of snapshot taken on that day.
    """
    day = py_roll_back_weekend(py_last_day(py_add_months(to_date(run_date).replace(day=1), -1)))
    return py_date_key(day), py_date_key(day, MONTH_END)


def composite_key(month: str) -> str:
    """Month-end composite key of a ``yyyyMM`` month: its last weekday + ``0001``."""
    first = _dt.date(int(month[:4]), int(month[4:6]), 1)
    return py_date_key(py_roll_back_weekend(py_last_day(first)), MONTH_END)
