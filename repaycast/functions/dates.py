"""Calendar arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_text_start(text: Column | str) -> Column:
    """First day of a ``yyyy-MM`` month given as text; null when the text is not a valid month."""
    t = _col(text)
    valid = t.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    return F.when(valid, F.to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))


def elapsed_periods(start: Column | str, end: Column | str, days: int = 30) -> Column:
    """Whole ``days``-long periods from start to end, floored (so -1 day gives -1)."""
    return F.floor(F.datediff(_col(end), _col(start)) / F.lit(days)).cast("int")


def month_index(d: Column | str) -> Column:
    """Months since year 0: year * 12 + month, so consecutive months differ by 1."""
    c = _col(d)
    return (F.year(c) * 12 + F.month(c)).cast("int")


def month_text(d: Column | str) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    return F.date_format(_col(d), "yyyy-MM")


def day_of_month_text(d: Column | str) -> Column:
    """Day of month as two-digit text, ``01`` to ``31``."""
    return F.date_format(_col(d), "dd")


def is_weekday(d: Column | str) -> Column:
    """1 for Monday to Friday, 0 for the weekend."""
    return F.when(F.weekday(_col(d)) < 5, 1).otherwise(0).cast("int")


def is_dawn(ts: Column | str) -> Column:
    """True for times from 01:00:00 to 07:59:59."""
    return F.hour(_col(ts)).between(1, 7)


def amount_band(amount: Column | str, width: int = 5000) -> Column:
    """Fixed-width band number, floor(amount / width)."""
    return F.floor(_col(amount) / F.lit(width)).cast("long")
