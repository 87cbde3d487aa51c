"""Scalar column expressions of the trade and inventory jobs."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock import defaults

# An optionally signed decimal: digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An optionally negative whole number.
INTEGER_PATTERN = r"^-?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_date_range(period: str | Column, start: _dt.date, end: _dt.date) -> Column:
    """True when ``period`` lies in ``[start, end]``; NULL for a NULL period."""
    return _col(period).between(F.lit(start), F.lit(end))


def year_month(period: str | Column) -> Column:
    """The ``yyyy-MM`` label of a date."""
    return F.date_format(_col(period), "yyyy-MM")


def unit_price(value: str | Column, quantity: str | Column) -> Column:
    """Value over quantity as a double; 0.0 when the quantity is not positive or NULL.

    A NULL value gives NULL. The guard also keeps ANSI mode from raising on zero.
    """
    v, q = _col(value), F.coalesce(_col(quantity), F.lit(0))
    return (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(q > 0, v.cast("double") / q.cast("double"))
        .otherwise(F.lit(0.0))
    )


def ratio_or_zero(total: str | Column, count: str | Column) -> Column:
    """``total / count`` as a double, 0.0 when ``count`` is not positive."""
    t, n = _col(total), _col(count)
    return F.when(n > 0, t.cast("double") / n.cast("double")).otherwise(F.lit(0.0))


def series_id(
    parts: Sequence[str | Column] = defaults.SERIES_ID_PARTS,
    separator: str = defaults.SERIES_ID_SEPARATOR,
) -> Column:
    """Join the series key parts with ``separator``; text is kept as it is.

    Parts may themselves contain the separator, so keep the key columns beside the id.
    """
    return F.concat_ws(separator, *[_col(p) for p in parts])


def strip_outer_space(text: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def parse_grouped_number(text: str | Column) -> Column:
    """Parse a count such as ``12,345`` to a double; anything else is NULL.

    Every comma is removed and outer white space trimmed; what remains must be an
    optionally signed decimal. ``(D)``, ``(Z)``, empty text, ``NaN``, ``inf`` and ``12d``
    are not numbers, although a plain cast would accept some of them.
    """
    cleaned = strip_outer_space(F.regexp_replace(_col(text), ",", ""))
    return F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast("double"))


def parse_whole_number(text: str | Column) -> Column:
    """An optional minus and digits as a bigint; anything else (or overflow) is NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_period(text: str | Column) -> Column:
    """``yyyy-MM-dd`` as that date, ``yyyy-MM`` as the month's first day, else NULL."""
    t = _col(text)
    return (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast("date"))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.concat(t, F.lit("-01")).try_cast("date"))
    )


def zero_pad(code: str | Column, width: int) -> Column:
    """Left-pad ``code`` with zeros to at least ``width`` characters, never truncating."""
    c = _col(code)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), F.lit("0"))


def build_geoid(state_code: str | Column, county_code: str | Column) -> Column:
    """Five-character county id: state code padded to 2, then county code padded to 3.

    NULL when either code is NULL; an empty county code becomes ``000``.
    """
    return F.concat(zero_pad(state_code, 2), zero_pad(county_code, 3))


def not_in_codes(code: str | Column, codes: Sequence[str]) -> Column:
    """True unless ``code`` is one of ``codes``; a NULL code is kept (a deny list)."""
    return ~F.coalesce(_col(code).isin(list(codes)), F.lit(False))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a function of one Column).

    Spark may substitute a projected expression wherever its alias is used, for
    example when it pushes a filter below a projection; binding the value to a lambda
    variable keeps an expensive expression (such as parsing JSON) from running once
    per use.
    """
    return F.get(F.transform(F.array(value), body), 0)


# Characters that print as nothing: zero-width space, zero-width non-joiner, zero-width
# joiner, byte-order mark.
INVISIBLE_PATTERN = "[\u200b\u200c\u200d\ufeff]"
# Space-like characters read as a plain space: no-break space, narrow no-break space and
# the fixed-width spaces from en quad to hair space.
SPACE_PATTERN = "[\u00a0\u202f\u2000-\u200a]"
# Dash-like characters read as a hyphen: hyphen, non-breaking hyphen, figure dash, en
# dash, em dash, minus sign.
DASH_PATTERN = "[\u2010\u2011\u2012\u2013\u2014\u2212]"


def loose_text(text: str | Column) -> Column:
    """Text folded for near-duplicate matching: lower case, invisible characters
    removed, unusual spaces and dashes made plain, runs of white space made single and
    outer space trimmed."""
    t = F.regexp_replace(_col(text), INVISIBLE_PATTERN, "")
    t = F.regexp_replace(t, SPACE_PATTERN, " ")
    t = F.regexp_replace(t, DASH_PATTERN, "-")
    t = F.regexp_replace(t, r"\s+", " ")
    return F.lower(F.trim(t))
