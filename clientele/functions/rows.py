"""Per-row arithmetic: totals, shares and ages.

Ratios use ``try_divide`` so a zero denominator yields null instead of an
ANSI-mode error, and a mean over rows then simply skips that row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_total(cols: Sequence[str]) -> Column:
    """Sum of the columns with a missing term counted as 0."""
    terms = [F.coalesce(_col(c), F.lit(0)) for c in cols]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def share_pct(part, whole) -> Column:
    """100 * part / whole as double; null when whole is 0 or null."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


def age_in(birth_year, as_of_year: int) -> Column:
    """Age reached in ``as_of_year`` (ignores month and day)."""
    return F.lit(as_of_year).cast("long") - _col(birth_year)


def age_at(birth_year, date_col) -> Column:
    """Age in the year of ``date_col`` (ignores month and day)."""
    return F.year(_col(date_col)).cast("long") - _col(birth_year)
