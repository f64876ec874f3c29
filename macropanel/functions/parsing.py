"""Lenient parsers for spreadsheet cells and link texts, as native Spark column expressions.

Every parser returns null (or the documented default) instead of failing, so a dirty cell never stops
a job in ANSI mode. Regular expressions gate each cast, because Spark's own string-to-double cast
also accepts forms such as ``1.5d`` that a spreadsheet reader would reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional sign and exponent.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# English month names, as written in link titles (matched case-sensitively).
MONTH_NAMES = "January|February|March|April|May|June|July|August|September|October|November|December"

# What names a date in a link title: from a month to the next year.
DATE_PHRASE = rf"(?:{MONTH_NAMES})\s.*?[0-9]{{4}}"

# Largest spreadsheet day serial that is still a valid date (9999-12-31).
MAX_DAY_SERIAL = 2958465


# Characters trimmed from cells and lines: the Unicode White_Space set (tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark, en quad through hair space,
# line and paragraph separators, narrow no-break space, medium mathematical space, ideographic space)
# and the byte order mark.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def strip_ws(c: Column) -> Column:
    """Trim all Unicode white space, tabs and no-break spaces included (plain ``trim`` only removes blanks)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def is_blank(c: Column) -> Column:
    """True when the cell is null or holds only white space."""
    return c.isNull() | (strip_ws(c) == F.lit(""))


def decimal_number(c: Column) -> Column:
    """The trimmed text read as a decimal number, else null (``NA``, ``--``, ``n.a.``, ``105.2*``)."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_RE), s.try_cast("double"))


def parse_month(c: Column) -> Column:
    """``JAN-2013`` or ``Jan-2013`` to 2013-01-01; spelled-out months and other text give null."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[A-Za-z]{3}-[0-9]{4}$"), F.try_to_date(F.initcap(s), "MMM-yyyy"))


def parse_rate(c: Column) -> Column:
    """A policy rate cell: blanks removed, one trailing ``%`` dropped, then a decimal number or null."""
    s = F.regexp_replace(F.regexp_replace(c, r"(?U)[\s\u00a0]", ""), r"%$", "")
    return F.when(s.rlike(DECIMAL_RE), s.try_cast("double"))


def parse_bps(c: Column) -> Column:
    """A decision code to a signed change in basis points.

    Blanks and parentheses are removed; an optional sign and a number remain for ``(+)25``, ``+25``,
    ``25`` and ``(-) 50``. Everything else (null, empty, ``P``, ``nan``, ``see note``, ``(+)x``, ``-``)
    gives 0.
    """
    s = F.regexp_replace(c, r"(?U)[\s\u00a0()]", "")
    return F.coalesce(F.when(s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), s.try_cast("double")), F.lit(0.0))


def parse_meeting_date(c: Column) -> Column:
    """A meeting date cell in any of the layouts the workbooks use, else null.

    ``yyyy-MM-dd``; ``dd/MM/yyyy`` (day first); ``Mon d, yyyy`` in any letter case; or a whole
    spreadsheet day serial ``n`` meaning 1899-12-30 plus ``n`` days.
    """
    s = strip_ws(c)
    serial = F.when(s.rlike(r"^[0-9]{1,7}$"), s.try_cast("int"))
    return (
        F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(s, "d/M/yyyy"))
        .when(
            s.rlike(r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$"),
            F.try_to_date(F.initcap(s), "MMM d, yyyy"),
        )
        .when(serial <= MAX_DAY_SERIAL, F.date_add(F.lit("1899-12-30").cast("date"), serial))
    )


def parse_last_date(text: Column) -> Column:
    """The last day named in the final ``Month days, year`` phrase of a text, else null.

    ``March 24, 26 and 27, 2020`` gives 2020-03-27; ``July 30 to August 1, 2018`` keeps July and gives
    2018-07-30; ``February 30, 2021`` does not exist and gives null.
    """
    phrase = F.try_element_at(F.regexp_extract_all(text, F.lit(DATE_PHRASE), F.lit(0)), F.lit(-1))
    month, year = F.regexp_extract(phrase, "^[A-Za-z]+", 0), F.right(phrase, F.lit(4))
    days = F.regexp_extract_all(F.left(phrase, F.length(phrase) - 4), F.lit("[0-9]{1,2}"), F.lit(0))
    last = F.array_max(days.cast("array<int>"))
    return F.when(last.isNotNull(), F.try_to_date(F.concat_ws(" ", month, last, year), "MMMM d yyyy"))


def fiscal_year_label(d: Column) -> Column:
    """April-to-March fiscal year of a date: 2020-03-31 gives ``2019-2020``, 2020-04-01 ``2020-2021``."""
    start = F.year(F.add_months(d, -3))
    return F.format_string("%d-%d", start, start + 1)
