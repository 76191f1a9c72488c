"""Repayment outcomes as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repaycast.schemas import MAX_LABEL, OVERDUE_DATE, PREPAY_CAP


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_overdue(repay_date: Column | str) -> Column:
    """True when an instalment was never repaid (missing date or the 2200-01-01 marker)."""
    r = _col(repay_date)
    return r.isNull() | (r == F.lit(OVERDUE_DATE))


def repay_label(due_date: Column | str, repay_date: Column | str, cap: int = MAX_LABEL) -> Column:
    """Class of a first instalment: 0 if overdue or late, else days before due + 1, capped."""
    due, rep = _col(due_date), _col(repay_date)
    return (F.when(rep.isNull() | (rep > due), F.lit(0))
            .otherwise(F.least(F.datediff(due, rep) + 1, F.lit(cap)))
            .cast("int"))


def prepay_days(due_date: Column | str, repay_date: Column | str) -> Column:
    """Days repaid before the due date; lateness and non-payment give -1."""
    due, rep = _col(due_date), _col(repay_date)
    d = F.datediff(due, rep)
    return F.when(rep.isNull() | (d < 0), F.lit(-1)).otherwise(d).cast("int")


def capped(days: Column | str, cap: int = PREPAY_CAP) -> Column:
    """Days early with everything above ``cap`` folded onto ``cap``."""
    return F.least(_col(days), F.lit(cap)).cast("int")


def periods_ahead(days: Column | str) -> Column:
    """Monthly periods repaid ahead: days / 30 rounded half to even."""
    return F.bround(_col(days).cast("double") / 30.0, 0).cast("int")


def shortfall(due_amt: Column | str, repay_amt: Column | str, repay_date: Column | str) -> Column:
    """Due amount (rounded half-even to 3 places) minus the repaid amount; -1 if overdue."""
    due, amt, rep = _col(due_amt), _col(repay_amt), _col(repay_date)
    return (F.when(rep.isNull() | amt.isNull(), F.lit(-1.0))
            .otherwise((F.bround(due, 3) - amt).cast("double")))
