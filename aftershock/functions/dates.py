"""Date expressions: strict pattern parsing, month starts and calendar parts.

Parsing never depends on ANSI mode, the time zone or the datetime parser
policy: a pattern is turned into a regular expression whose groups give the
year, month and day, and the date is built only when those form a real
calendar day. Anything else is NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = re.compile(r"y+|M+|d+")


def pattern_regex(pattern: str) -> tuple[str, dict[str, int]]:
    """Regular expression for a date pattern of y, M and d fields.

    'MM' and 'dd' need two digits, 'M' and 'd' take one or two, 'yyyy' four
    and 'yy' two. Other characters must appear literally. Returns the regex
    and the capture-group number of each field.
    """
    parts, groups, pos, group = ["^"], {}, 0, 0
    for m in _FIELD.finditer(pattern):
        parts.append(re.escape(pattern[pos:m.start()]))
        token = m.group()
        group += 1
        if token[0] == "y":
            width = "{4}" if len(token) >= 3 else "{2}"
        else:
            width = "{2}" if len(token) >= 2 else "{1,2}"
        parts.append(r"(\d" + width + ")")
        groups[token[0]] = group
        pos = m.end()
    parts.append(re.escape(pattern[pos:]))
    parts.append("$")
    if set(groups) != {"y", "M", "d"}:
        raise ValueError(f"date pattern needs year, month and day: {pattern!r}")
    return "".join(parts), groups


def parse_date(col: Column | str, pattern: str) -> Column:
    """Text to a date with ``pattern`` (e.g. 'MM/dd/yyyy'); NULL when the text
    does not have that shape or is not a real calendar day.

    ``try_to_date`` parses, then the date is formatted back with the same
    pattern and must give the text again (after dropping leading zeros of
    fields when the pattern does not pad them). The round trip rejects other
    spellings and any day a lenient parser would roll over (30 February),
    so the result depends on neither ANSI mode nor the parser policy. For
    padded patterns no regular expression is needed at all. A column that holds
    dates already is returned as it is, so typed tables serve like raw extracts.
    """
    source = F.col(col) if isinstance(col, str) else col
    return F.when(F.typeof(source) == "date", source.try_cast("date")).otherwise(_from_text(source.cast("string"), pattern))


def _from_text(text: Column, pattern: str) -> Column:
    regex, _ = pattern_regex(pattern)
    parsed = F.try_to_date(text, pattern)
    shown = F.date_format(parsed, pattern)
    if _is_padded(pattern):
        return F.when((F.length(text) == len(pattern)) & (shown == text), parsed)
    same = shown == F.regexp_replace(text, r"(^|[^0-9])0+([0-9])", "$1$2")
    return F.when(text.rlike(regex) & same, parsed)


def _is_padded(pattern: str) -> bool:
    return all(len(m.group()) >= 2 for m in _FIELD.finditer(pattern))


def date_from_parts(year: Column | str, month: Column | str) -> Column:
    """First day of a month from year and month numbers; NULL unless the month
    is 1 to 12 and the year 1 to 9999 (13 marks annual averages)."""
    y = (F.col(year) if isinstance(year, str) else year).try_cast("int")
    m = (F.col(month) if isinstance(month, str) else month).try_cast("int")
    ok = y.between(1, 9999) & m.between(1, 12)
    return F.when(ok, F.make_date(y, m, F.lit(1)))


def month_start(col: Column | str) -> Column:
    """Day 1 of the date's month."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "MM")
