"""Column -> Column helpers, all built from JVM-side Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date text is accepted only inside this year range (the range pandas can hold).
MIN_DATE_YEAR = 1677
MAX_DATE_YEAR = 2262


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """Floating NaN becomes NULL so aggregates treat it as missing."""
    c = _c(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def clip(col: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Bound a value; a missing value stays missing (unlike greatest/least)."""
    c = _c(col)
    out = F.when(c.isNull(), F.lit(None))
    if lo is not None:
        out = out.when(c < F.lit(lo), F.lit(lo))
    if hi is not None:
        out = out.when(c > F.lit(hi), F.lit(hi))
    return out.otherwise(c).cast("double")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def round_half_away(col: Column | str, digits: int) -> Column:
    """Round halves away from zero at ``digits`` decimals.

    Scales first and rounds to a whole number, so the result is the same as
    ``round(x * 10^k) / 10^k`` in SQL engines that round the scaled double.
    """
    scale = float(10 ** digits)
    return F.round(_c(col).cast("double") * F.lit(scale), 0) / F.lit(scale)


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round halves to even (banker's rounding) on the scaled value."""
    scale = float(10 ** digits)
    return F.bround(_c(col).cast("double") * F.lit(scale), 0) / F.lit(scale)


def log_amount(col: Column | str) -> Column:
    """ln(1 + x)."""
    return F.log1p(_c(col).cast("double"))


def parse_date(col: Column | str, min_year: int = MIN_DATE_YEAR, max_year: int = MAX_DATE_YEAR) -> Column:
    """Strict ``YYYY-MM-DD`` text to a date; anything else, or a far-off year, is NULL."""
    c = _c(col)
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    year = F.year(parsed)
    return F.when(shaped & (year >= min_year) & (year <= max_year), parsed)


def parse_number(col: Column | str) -> Column:
    """Whole text as a plain decimal number, else NULL (no separators, no '-')."""
    c = _c(col)
    plain = c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(plain, c.try_cast("double"))


def years_between(end: Column | str, start: Column | str) -> Column:
    """Signed whole days between two dates divided by 365.25."""
    return F.datediff(_c(end), _c(start)).cast("double") / F.lit(365.25)


def category_count(col: Column | str, sep: str = "|") -> Column:
    """Number of separators plus one; NULL and empty text both give 1."""
    c = F.coalesce(_c(col), F.lit(""))
    return (F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit("")))).cast("int") + F.lit(1)


def indicator(col: Column | str, value) -> Column:
    """1 where the column equals ``value``, else 0 (NULL gives 0)."""
    return _c(col).eqNullSafe(F.lit(value)).cast("int")


def month_key(col: Column | str) -> Column:
    """Date or timestamp to ``YYYY-MM`` text."""
    return F.date_format(_c(col), "yyyy-MM")


def entity_label(entity_id: Column | str, sector: Column | str) -> Column:
    """``id (sector)`` label for charts."""
    return F.format_string("%s (%s)", _c(entity_id), _c(sector))


def risk_band(col: Column | str, medium: float, high: float) -> Column:
    """'high' above ``high``, 'medium' above ``medium``, else 'low'; strict comparisons."""
    c = _c(col)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c > F.lit(high), F.lit("high"))
            .when(c > F.lit(medium), F.lit("medium"))
            .otherwise(F.lit("low")))


def strictly_between(col: Column | str, lo: float, hi: float) -> Column:
    """True when lo < value < hi; both ends excluded, and a missing value is not in range."""
    c = _c(col)
    return c.isNotNull() & (c > F.lit(lo)) & (c < F.lit(hi))


def blend_scores(p: Column | str, anomaly: Column | str, weight: float = 0.7) -> Column:
    """Risk score: ``weight`` x model probability + (1 - ``weight``) x anomaly score."""
    return F.lit(weight) * _c(p) + F.lit(1.0 - weight) * _c(anomaly)


__all__ = [
    "blend_scores", "category_count", "clip", "entity_label", "indicator", "log_amount", "month_key",
    "nan_to_null", "parse_date", "parse_number", "risk_band", "round_half_away",
    "round_half_even", "safe_ratio", "strictly_between", "years_between",
]
