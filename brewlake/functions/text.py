"""Text cleaning expressions.

Three notions of white space are used on purpose, each where the directory's rules
call for it:

* ``trim_spaces`` removes only U+0020 at both ends (Spark's ``trim``); tabs and
  no-break spaces stay.  Used to clean values and to decide blankness.
* ``partition_slug`` collapses each run of ASCII white space (space, tab, LF, VT, FF,
  CR) into ``_`` so a value can name a directory.
* ``strip_unicode`` removes every Unicode white-space character at both ends, plus
  the four information separators U+001C..U+001F, which is what a reader of the
  dashboard sees as "padding".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space collapsed in partition slugs: space, tab, LF, VT, FF, CR.
_ASCII_SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
# Unicode white space (Java's Unicode White_Space class) plus U+001C..U+001F, at either end.
_UNICODE_EDGE_SPACE = "(?U)^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$"
# Slug used when a value is null or empty.
UNKNOWN = "unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(_col(c))


def normalize(c: Column | str) -> Column:
    """Trim U+0020 at both ends, then lower-case by Unicode rules; null stays null."""
    return F.lower(F.trim(_col(c)))


def strip_unicode(c: Column | str) -> Column:
    """Remove Unicode white space (and U+001C..U+001F) at both ends; case is kept."""
    return F.regexp_replace(_col(c), _UNICODE_EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when null or empty after trimming U+0020 spaces; never null."""
    return F.coalesce(F.trim(_col(c)), F.lit("")) == F.lit("")


# Any character that is not Unicode white space nor U+001C..U+001F.
_UNICODE_NON_SPACE = "(?U)[^\\s\\x1c-\\x1f]"


def is_blank_unicode(c: Column | str) -> Column:
    """True when empty or only Unicode white space (null gives null).

    Searches for one non-space character, which stops at the first one found, instead
    of stripping the whole text.
    """
    return ~_col(c).rlike(_UNICODE_NON_SPACE)


def partition_slug(c: Column | str) -> Column:
    """Never-null directory key: normalized, ASCII white-space runs to ``_``, empty to ``unknown``."""
    slug = F.regexp_replace(normalize(c), _ASCII_SPACE_RUN, "_")
    return F.coalesce(F.nullif(slug, F.lit("")), F.lit(UNKNOWN))


def bucket_unknown(c: Column | str) -> Column:
    """Dashboard bucket: null and '' read as ``unknown``; other values unchanged."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(UNKNOWN))
