"""Hour text: positional parts, strict parsing, rebuilding and layout checks.

Everything here is a Catalyst expression, so it stays inside whole-stage
codegen and is evaluated once per row next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velocast.schemas import HOUR_FORMAT

_PLAIN_INT = r"^[0-9]+\z"
# The digits of HOUR_FORMAT.
_STRICT_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_token(text, pattern: str, index: int) -> Column:
    """Piece ``index`` (zero-based) of ``text`` split on the regex ``pattern``; NULL when missing."""
    return F.get(F.split(_col(text), pattern, -1), index)


def plain_int(piece: Column) -> Column:
    """The piece as an int when it is a plain decimal integer, else NULL."""
    return F.when(piece.rlike(_PLAIN_INT), piece.try_cast("int"))


def text_parts(text, order: str = "ymd") -> dict[str, Column]:
    """Year, month, day and hour taken from the text by position, dates unchecked.

    The text is split on single spaces into a date and a time piece; the date
    piece is split on '-' and read as year-month-day (``order='ymd'``) or
    month-day-year (``order='mdy'``); the hour is the first ':' piece of the time.
    """
    if order not in ("ymd", "mdy"):
        raise ValueError("order must be 'ymd' or 'mdy'")
    date_piece = split_token(text, " ", 0)
    time_piece = split_token(text, " ", 1)
    pieces = [plain_int(split_token(date_piece, "-", i)) for i in range(3)]
    if order == "ymd":
        year, month, day = pieces
    else:
        month, day, year = pieces
    hour = plain_int(split_token(time_piece, ":", 0))
    return {"year": year, "month": month, "day": day, "hour": hour}


def strict_hour(text, trim: bool = True) -> Column:
    """The text read strictly as ``yyyy-MM-dd HH:mm:ss`` in UTC, as TIMESTAMP_NTZ.

    Any other layout, or an impossible date or time, gives NULL. A cast reads the same
    times as a format does, in less time, but more layouts, so the layout is tested first.
    """
    t = _col(text)
    if trim:
        t = F.trim(t)
    return F.when(t.rlike(_STRICT_LAYOUT), t.try_cast("timestamp_ntz"))


# A date (year first, or month first with - or /), a blank or T, and a time with or without seconds.
_ANY_LAYOUT = (r"^(?:(\d{4})-(\d{1,2})-(\d{1,2})|(\d{1,2})([-/])(\d{1,2})\5(\d{4}))"
               r"[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}))?\z")


def any_layout_hour(text) -> Column:
    """The trimmed text read in any of the feed's layouts of date and time; NULL if it is no real time.

    Leading zeros and seconds may be missing; a date without a time is not read.
    """
    def part(*groups: int) -> Column:
        return F.concat(*[F.regexp_extract(F.trim(_col(text)), _ANY_LAYOUT, g) for g in groups])

    month, day, hour, minute, second = (F.lpad(part(*g), 2, "0") for g in ((2, 4), (3, 6), (8,), (9,), (10,)))
    return strict_hour(F.concat(part(1, 7), F.lit("-"), month, F.lit("-"), day, F.lit(" "),
                                hour, F.lit(":"), minute, F.lit(":"), second), trim=False)


def calendar_parts(ts) -> dict[str, Column]:
    """Year, month, day of month and hour of a timestamp, by date rules."""
    t = _col(ts)
    return {"year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t), "hour": F.hour(t)}


def rebuild_hour_text(year, month, day, hour) -> Column:
    """Unpadded hour text such as ``2011-1-2 5:00:00``; NULL if any part is NULL."""
    s = [_col(c).cast("string") for c in (year, month, day, hour)]
    return F.concat(s[0], F.lit("-"), s[1], F.lit("-"), s[2], F.lit(" "), s[3], F.lit(":00:00"))


def hour_text(ts) -> Column:
    """A parsed hour written back as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(ts), HOUR_FORMAT)


def layout(text) -> Column:
    """'standard' when the text is exactly a real hour, 'padded' when only trimming
    makes it one, else 'other'."""
    t = _col(text)
    return (F.when(strict_hour(t, trim=False).isNotNull(), F.lit("standard"))
            .when(strict_hour(t, trim=True).isNotNull(), F.lit("padded"))
            .otherwise(F.lit("other")))
