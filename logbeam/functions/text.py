"""String helpers for log fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, the set that (?U)\s matches in the line
# pattern: tab, LF, VT, FF, CR, space, NEL, NBSP, ogham space mark, the
# U+2000..U+200A spaces, line and paragraph separators, narrow NBSP, medium
# mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

RAW_LINE_CHARS = 500


def strip_line(line: Column) -> Column:
    """Remove white space of any kind at both ends of a line."""
    # Most lines begin and end with a visible ASCII character and needn't be searched.
    bare = (line >= "!") & (line < "\x7f") & F.substring(line, -1, 1).between("!", "~")
    return F.when(bare, line).otherwise(F.btrim(line, F.lit(WHITESPACE)))


def endpoint_of(target: Column) -> Column:
    """The request target up to its first ``?`` (empty when it starts with one)."""
    return F.substring_index(target, "?", 1)


def truncate_raw_line(line: Column) -> Column:
    """The first 500 characters of the unstripped line."""
    return F.substring(line, 1, RAW_LINE_CHARS)


def status_category(status_code: Column) -> Column:
    """Hundreds digit followed by ``xx``: 404 -> ``4xx``."""
    return F.concat(F.floor(status_code / 100).cast("string"), F.lit("xx"))


def reason_family(reason: Column) -> Column:
    """``invalid_field:status=999`` -> ``invalid_field``; other reasons unchanged."""
    return F.substring_index(reason, ":", 1)
