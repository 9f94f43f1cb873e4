"""Column expressions: text cleaning, row arithmetic and distribution tails."""

from clientele.functions.rows import age_at, age_in, row_total, share_pct
from clientele.functions.text import (
    clean_code,
    is_bad_income,
    parse_currency,
    parse_date_by_format,
    parse_income,
    strip_ws,
)

__all__ = [
    "age_at", "age_in", "row_total", "share_pct", "clean_code", "is_bad_income",
    "parse_currency", "parse_date_by_format", "parse_income", "strip_ws",
]
