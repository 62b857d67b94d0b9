"""Ratios of the summary: shares, growth and truncating division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c: Column) -> Column:
    return c.cast("double")


def share_pct(part: Column, total: Column) -> Column:
    """``part / total * 100`` as a double; NULL when the total is 0."""
    return F.try_divide(as_double(part), as_double(total)) * F.lit(100.0)


def int_quotient(num: Column, den: Column) -> Column:
    """Integer division truncating toward zero; NULL when ``den`` is 0 or NULL."""
    num_l = num.cast("long")
    den_l = den.cast("long")
    # num - num % den is an exact multiple of den, so the division is exact.
    whole = num_l - F.try_mod(num_l, den_l)
    return F.when(den_l != 0, F.try_divide(whole, den_l).cast("long"))


def exact_quotient(num: Column, den: Column) -> Column:
    return F.try_divide(as_double(num), as_double(den))


def growth(last: Column, prior: Column, truncate: bool = False) -> Column:
    """Period-over-period growth.

    ``last / prior - 1`` when prior is not 0 (truncated to a whole number
    first if ``truncate``); 0 when both are 0; 1 when only prior is 0, even if
    last is negative; NULL when either is NULL.
    """
    if truncate:
        ratio = int_quotient(last, prior).cast("double")
    else:
        ratio = exact_quotient(last, prior)
    return (F.when(prior != 0, ratio - F.lit(1.0))
             .when((prior == 0) & (last == 0), F.lit(0.0))
             .when((prior == 0) & (last != 0), F.lit(1.0)))


def mean_gap(tenure_days: Column, visits: Column, truncate: bool = True) -> Column:
    """Days between visits: tenure over (visits - 1); NULL unless visits > 1."""
    q = int_quotient(tenure_days, visits - 1).cast("double") if truncate \
        else exact_quotient(tenure_days, visits - 1)
    return F.when(visits > 1, q)
