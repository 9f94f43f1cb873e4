"""Column expressions that clean landed text values.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen on the executors; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# or a bare fraction.  Exponents, words and stray characters do not qualify.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Date patterns the source systems are known to use (Spark pattern letters).
# Known patterns get a constant formatter; any other pattern still parses,
# through the slower per-row formatter.
KNOWN_DATE_FORMATS = ["M/d/yy", "yyyy-MM-dd", "dd.MM.yyyy"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_code(c) -> Column:
    """White space trimmed and upper-cased, for codes such as countries."""
    return F.upper(strip_ws(c))


def income_digits(c) -> Column:
    """Income text trimmed and stripped of currency signs and separators."""
    return F.regexp_replace(strip_ws(c), r"[$,]", "")


def parse_income(c) -> Column:
    """Parse money text such as `` $66,267.05 `` to a double.

    Null stays null; text that is not a decimal number once ``$`` and ``,``
    are removed becomes null (see :func:`is_bad_income` to flag it).
    """
    digits = income_digits(c)
    return F.when(digits.rlike(DECIMAL_PATTERN), digits.try_cast("double"))


def is_bad_income(c) -> Column:
    """True where income text is present but is not a number."""
    return _col(c).isNotNull() & parse_income(c).isNull()


def parse_currency(c, strict: bool = False) -> Column:
    """Strip ``$`` and ``,`` and convert to double.

    With ``strict`` a malformed value raises at run time (ANSI cast), the way
    a hand-written converter would fail loudly; otherwise it becomes null.
    """
    digits = income_digits(c)
    if strict:
        return F.when(_col(c).isNotNull(), digits.cast("double"))
    return parse_income(c)


def parse_date_by_format(text, fmt) -> Column:
    """Parse date text with a per-row Spark pattern; null when it does not parse.

    Two-digit years (``yy``) resolve to 20yy, as Spark's pattern rules say.
    """
    text, fmt = _col(text), _col(fmt)
    expr = None
    for pattern in KNOWN_DATE_FORMATS:
        parsed = F.try_to_date(text, pattern)
        expr = F.when(fmt == pattern, parsed) if expr is None else expr.when(fmt == pattern, parsed)
    return expr.otherwise(F.call_function("try_to_date", text, fmt))
