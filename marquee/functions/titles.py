"""Title cleaning rules.

Two keys exist because the feed and the metadata service spell titles
differently: the feed key strips edition marks, anniversaries, bracketed
suffixes and trailing years; the metadata key only lower-cases and drops one
punctuation character. Both rules touch the *first* offending character or
whitespace run only, so the patterns below anchor at the start of the text and
use a lazy prefix (``\\A(.*?)``) to express "first match" with Spark's
replace-all ``regexp_replace``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the cleaning rules define it: space, tab, newline, form feed,
# carriage return (no vertical tab).
WS = r"[ \t\n\f\r]"

# Edition marks that end the meaningful part of a feed title (case-sensitive).
EDITION_MARKS = ["Re-release", "Remaster", "IMAX", "3D", "4K", "HD"]

_EDITION = rf"(?s){WS}*(?:{'|'.join(EDITION_MARKS)}).*\z"
_ANNIVERSARY = rf"(?s){WS}*\d+(?:{WS}*(?:th|st|nd|rd))?{WS}*(?:Year{WS}*)?Anniversary.*\z"
# A text bracketed as a whole is group 1 and stays. As one pattern, so that the steps
# before it run once for each title.
_WRAPPED_OR_BRACKET = rf"(?s)(\A\(.*\)\z)|{WS}*\([^)]*\)\z"
_FIRST_ODD_CHAR = rf"(?s)\A(.*?)[^\w \t\n\f\r\-:']"
_FIRST_WS_RUN = rf"(?s)\A(.*?){WS}+"
_TRAILING_YEAR = rf"{WS}+(?:19|20)\d{{2}}\z"
_FIRST_NON_ALNUM = r"(?s)\A(.*?)[^a-zA-Z0-9 ]"


_ODD_CHAR = r"[^\w \t\n\f\r\-:']"
_WS_RUN = rf"{WS}+"


def clean_feed_title(title: Column, replace_all: bool = False) -> Column:
    """Matching key of a feed title; NULL stays NULL.

    1. cut from the first edition mark (with leading whitespace) to the end;
    2. cut from the first anniversary phrase to the end;
    3. drop a final bracketed part unless the whole text is bracketed;
    4. turn the first character outside letters, digits, ``_``, whitespace,
       ``-``, ``:`` and ``'`` into a space;
    5. collapse the first whitespace run to one space;
    6. drop a trailing 19xx/20xx year preceded by whitespace;
    7. trim spaces and lower-case.

    ``replace_all`` applies steps 4 and 5 to every match instead of the
    first one (every odd character becomes a space, every run collapses).
    """
    s1 = F.regexp_replace(title, _EDITION, "")
    s2 = F.regexp_replace(s1, _ANNIVERSARY, "")
    s3 = F.regexp_replace(s2, _WRAPPED_OR_BRACKET, "$1")
    if replace_all:
        s4 = F.regexp_replace(s3, _ODD_CHAR, " ")
        s5 = F.regexp_replace(s4, _WS_RUN, " ")
    else:
        s4 = F.regexp_replace(s3, _FIRST_ODD_CHAR, "$1 ")
        s5 = F.regexp_replace(s4, _FIRST_WS_RUN, "$1 ")
    s6 = F.regexp_replace(s5, _TRAILING_YEAR, "")
    return F.lower(F.trim(s6))


def metadata_title_key(title: Column) -> Column:
    """Matching key of a metadata title: lower-case, delete the first character
    that is not an ASCII letter, digit or space, trim spaces."""
    return F.trim(F.regexp_replace(F.lower(title), _FIRST_NON_ALNUM, "$1"))
