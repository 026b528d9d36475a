"""Column functions over free text: trimming, encoding repair, page clean-up,
language tags, prefix keys, tokens and labels.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, line breaks and no-break spaces too).
TRIM_PATTERN = r"(?U)^\s+|\s+$"
# Any character outside Latin-1: such text cannot be UTF-8 bytes read as Latin-1.
NOT_LATIN1_PATTERN = r"[^\x00-\xFF]"
# Everything through the last run of three 12-space lines that precedes the lyrics.
INDENT_PATTERN = "(?s)^.* {12}\n {12}\n {12}"
# Characters a prefix key may start with.  The key of a token's text starts at a letter;
# the key of a song's text also at one of the characters between Z and a: [ \ ] ^ _ `
TOKEN_KEY_START = "[A-Za-z]"
SONG_KEY_START = "[A-z]"
# A token: a run of letters, marks and digits, optionally joined to further runs
# by single apostrophes or hyphens; or one character that is none of those and
# not a separator or control character.
TOKEN_PATTERN = (
    r"[\p{L}\p{M}\p{N}]+(?:['-][\p{L}\p{M}\p{N}]+)*|[^\p{L}\p{M}\p{N}\p{Z}\p{C}]"
)
# Letters that mark a text as Estonian.
ESTONIAN_MARKERS = "öüõä"
# The two study periods: the first ends with 2005 included, the second with 2015.
STUDY_PERIODS = ((2005, "1994-2005"), (2015, "2006-2015"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), TRIM_PATTERN, "")


def repair_latin1_mojibake(c) -> Column:
    """Undo one round of UTF-8 text decoded as Latin-1.

    Text with a character above U+00FF is left alone; otherwise its characters
    are taken as Latin-1 bytes and, when those bytes are valid UTF-8, decoded as
    UTF-8.  Pure ASCII maps to itself.  Damage from other code pages stays.
    """
    c = _col(c)
    fixed = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(~c.rlike(NOT_LATIN1_PATTERN), fixed), c)


def strip_page_boilerplate(c) -> Column:
    """Cut page furniture around lyrics, in order: everything from the first
    ``/*``; everything through the last ``*``; everything through the last
    indentation block of three 12-space lines."""
    c = F.substring_index(_col(c), "/*", 1)
    c = F.substring_index(c, "*", -1)
    return F.regexp_replace(c, INDENT_PATTERN, "")


def language_tag(c, markers: str = ESTONIAN_MARKERS, hit: str = "et", miss: str = "en") -> Column:
    """``hit`` when the lower-cased text holds a marker letter, else ``miss``; NULL stays NULL."""
    m = F.lower(_col(c)).rlike("[" + markers + "]")
    return F.when(m, F.lit(hit)).when(~m, F.lit(miss))


def study_period(year, periods=STUDY_PERIODS) -> Column:
    """Right-closed period bins: a year up to the first bound gets the first label, etc."""
    year = _col(year)
    out = None
    for bound, label in periods:
        out = (F.when(year <= bound, F.lit(label)) if out is None
               else out.when(year <= bound, F.lit(label)))
    return out


def prefix_key(c, n: int = 10, start: str = TOKEN_KEY_START) -> Column:
    """Join key of a text: of its first ``n`` characters, the part from the first
    one matching ``start`` to the end of that line, lower-cased and trimmed; NULL if none."""
    head = F.substring(_col(c), 1, n)
    part = F.regexp_substr(head, F.lit(start + ".*"))
    return trim_unicode(F.lower(part))


def tokens(c) -> Column:
    """Array of the word and punctuation tokens of a text, in text order."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def has_letter(c) -> Column:
    return _col(c).rlike(r"\p{L}")


def has_letter_or_digit(c) -> Column:
    return _col(c).rlike(r"[\p{L}\p{N}]")


def has_ascii_digit(c) -> Column:
    return _col(c).rlike("[0-9]")


def count_label(name, n, unit: str | None = None) -> Column:
    """``name (n)`` or ``name (n unit)``; NULL when any part is NULL."""
    tail = F.lit(")") if unit is None else F.lit(" " + unit + ")")
    return F.concat(_col(name), F.lit(" ("), _col(n).cast("string"), tail)


def url_host(c) -> Column:
    """Lower-cased part of a URL between ``://`` and the next ``/``."""
    c = _col(c)
    return F.when(c.contains("://"), F.lower(F.regexp_extract(c, "://([^/]*)", 1)))
