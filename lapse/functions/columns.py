"""Small column helpers shared by the feature families."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (also for NULL)."""
    return F.when(cond, 1).otherwise(0)


def flag12(cond: Column) -> Column:
    """2 when the condition holds, else 1 (also for NULL): the member-profile coding."""
    return F.when(cond, 2).otherwise(1)


def differs(a: Column, b: Column) -> Column:
    """Two values differ unless both are non-NULL and equal; never NULL."""
    return ~(a.isNotNull() & b.isNotNull() & (a == b))


def same(a: Column, b: Column) -> Column:
    """Both non-NULL and equal; never NULL."""
    return a.isNotNull() & b.isNotNull() & (a == b)


def ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE; NULL when either is NULL or den is 0 (never NaN or infinite)."""
    return F.try_divide(num.cast("double"), den.cast("double"))



def nullif_zero(c: Column) -> Column:
    """NULL in place of a zero count."""
    return F.when(c != 0, c)
