"""Dates: Polish day headers of the usage sheets and epoch-millisecond repetitions.

Day headers look like ``5 września 2024``.  Parsing follows two layers:

1. ISO *text*: split on runs of Unicode white space (no-break spaces included).  Fewer
   than three tokens leave the header unchanged.  Otherwise token 1 is the day (left
   padded with ``0`` to at least two characters, never truncated), lower-cased token 2
   is looked up among the twelve genitive month names (unknown names fall back to
   ``01``), and token 3 is the year.  Later tokens such as ``r.`` are ignored.
2. DATE: the text when it is ``dddd-dd-dd`` and a real calendar date, else NULL.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genitive Polish month names, January to December, as they appear in day headers.
POLISH_MONTHS_GENITIVE = [
    "stycznia", "lutego", "marca", "kwietnia", "maja", "czerwca",
    "lipca", "sierpnia", "września", "października", "listopada", "grudnia",
]

# Unicode white space: what a plain whitespace split of Python text breaks on.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _month_number_map() -> Column:
    """Map from genitive month name to its two-digit number."""
    return F.create_map(
        *chain.from_iterable(
            (F.lit(name), F.lit(f"{i:02d}")) for i, name in enumerate(POLISH_MONTHS_GENITIVE, 1)
        )
    )


def header_tokens(header: Column) -> Column:
    """The header split on runs of Unicode white space (array<string>, NULL for NULL)."""
    # Much cheaper than a search for everything outside a class of so many characters.
    spaced = F.translate(header, WHITESPACE, " " * len(WHITESPACE))
    return F.filter(F.split(spaced, " "), lambda token: token != "")


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once (a one-element array and a lambda)."""
    return F.get(F.transform(F.array(value), body), 0)


def _iso_from_tokens(header: Column, tokens: Column) -> Column:
    day = F.get(tokens, 0)
    month = F.coalesce(F.try_element_at(_month_number_map(), F.lower(F.get(tokens, 1))), F.lit("01"))
    year = F.get(tokens, 2)
    padded_day = F.lpad(day, F.greatest(F.length(day), F.lit(2)), F.lit("0"))
    return F.when(F.size(tokens) < 3, header).otherwise(
        F.concat(year, F.lit("-"), month, F.lit("-"), padded_day)
    )


def polish_header_iso_text(header: Column) -> Column:
    """ISO date text of a Polish day header, following the layer-1 rules above."""
    return _bind(header_tokens(header), lambda tokens: _iso_from_tokens(header, tokens))


def polish_header_date(header: Column) -> Column:
    """DATE of a Polish day header, or NULL when its ISO text is not a real date."""
    return _bind(
        polish_header_iso_text(header),
        lambda iso: F.when(iso.rlike(ISO_DATE_PATTERN), iso.try_cast("date")),
    )


def is_january_fallback(header: Column) -> Column:
    """True when the header has three tokens or more and token 2 names no month."""
    tokens = header_tokens(header)
    known = F.lower(F.get(tokens, 1)).isin(*POLISH_MONTHS_GENITIVE)
    return F.coalesce((F.size(tokens) >= 3) & ~known, F.lit(False))


def epoch_ms_to_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds; seconds are ``ms / 1000`` truncated to zero.

    Whole-number arithmetic, so the session time zone never matters:
    1704067199999 -> 2023-12-31, -1 -> 1970-01-01, -1000 -> 1969-12-31.
    """
    seconds = F.call_function("div", ms.cast("bigint"), F.lit(1000))
    days = F.call_function("div", seconds - F.pmod(seconds, F.lit(86_400)), F.lit(86_400))
    return F.date_from_unix_date(days.try_cast("int"))
