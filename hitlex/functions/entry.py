"""Column functions that parse one chart entry such as ``Artist - Track (123)``.

The rules keep the quirks of the original study, because they define which
number counts as votes and which URL a song's lyrics live under:

* votes are read from the *raw* entry: a character other than ``(``, spaces,
  one to four digits, spaces and a closing ``)`` must end it, so ``(5)`` gives
  no votes while ``(12345)`` gives 12345 (the longest such end is ``12345)``);
* the title loses a leading ``-NN`` and any one character, and a final
  bracketed number of two to four digits;
* the artist is the text before the *last* `` - ``, the track the text after
  the *first* one, so ``A - B - C`` gives artist ``A - B`` and track ``B - C``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitlex.functions.text import _col, trim_unicode

# A leading dash, two digits and any one character, as in "-07.".
ENTRY_PREFIX_PATTERN = "(?s)^-[0-9]{2}."
# The longest end made of a non-"(" character, spaces, 1-4 digits, spaces and ")".
VOTES_PATTERN = r"[^(] *[0-9]{1,4} *\)$"
# A final bracketed number of 2-4 digits.
VOTE_SUFFIX_PATTERN = r"\( *[0-9]{2,4} *\)$"
# Everything before the last " - ", and everything after the first one.
ARTIST_PATTERN = "(?s)^(.*) - "
TRACK_PATTERN = "(?s) - (.*)$"

# Other names of an artist in chart titles: (text to replace once, replacement).
TITLE_ALIASES = (("Vaiko Eplik Ja Eliit", "Vaiko Eplik"),)
# Artists that also stand for every longer name containing theirs.
CANONICAL_ARTISTS = ("Terminaator",)

# Slug rewrite, applied once each and in this order: literal replacements after
# lower-casing and trimming the title.
SLUG_STEPS = (
    (" ", "_"),
    ("_-_", "-"),
    ("ö", "o"),
    ("õ", "o"),
    ("ä", "a"),
    ("ü", "u"),
    (".", "_"),
    ("@_the_sun", ""),
    ("&_the_sun", ""),
    ("_-", "-"),
    ("__", "_"),
    ("_&", ""),
)
# Characters deleted at the end of the slug rewrite.
SLUG_DELETED = ",?!'"


def year_from_url(c) -> Column:
    """The last four characters of a URL as an integer, NULL when not a number."""
    return F.substring(_col(c), -4, 4).try_cast("int")


def strip_entry_prefix(c) -> Column:
    return F.regexp_replace(_col(c), ENTRY_PREFIX_PATTERN, "")


def apply_aliases(c, aliases=TITLE_ALIASES) -> Column:
    """Replace the first occurrence of each alias, in order."""
    c = _col(c)
    for old, new in aliases:
        pattern = "(?s)^(.*?)" + "\\Q" + old + "\\E"
        c = F.regexp_replace(c, pattern, "$1" + new.replace("\\", "\\\\").replace("$", "\\$"))
    return c


def parse_votes(raw_entry) -> Column:
    """Votes from the end of a raw entry as a long, NULL when absent or not a number."""
    part = F.regexp_substr(_col(raw_entry), F.lit(VOTES_PATTERN))
    return trim_unicode(F.replace(part, F.lit(")"), F.lit(""))).try_cast("long")


def strip_vote_suffix(c) -> Column:
    return F.regexp_replace(_col(c), VOTE_SUFFIX_PATTERN, "")


def entry_title(raw_entry, aliases=TITLE_ALIASES) -> Column:
    """Cleaned title: prefix dropped, aliases applied, vote suffix dropped, trimmed."""
    t = strip_entry_prefix(raw_entry)
    t = apply_aliases(t, aliases)
    return trim_unicode(strip_vote_suffix(t))


def extract_artist(title, canonical=CANONICAL_ARTISTS) -> Column:
    """Text before the last `` - ``, trimmed; NULL without a separator.

    An artist containing one of ``canonical`` becomes exactly that name.
    """
    title = _col(title)
    a = F.when(title.contains(" - "), F.regexp_extract(title, ARTIST_PATTERN, 1))
    for name in canonical:
        a = F.when(a.contains(name), F.lit(name)).otherwise(a)
    return trim_unicode(a)


def extract_track(title) -> Column:
    """Text after the first `` - ``, trimmed; NULL without a separator."""
    title = _col(title)
    return trim_unicode(F.when(title.contains(" - "), F.regexp_extract(title, TRACK_PATTERN, 1)))


def fold_diacritics(c, src: str = "öõäü", dst: str = "ooau") -> Column:
    """Replace each letter of ``src`` by the letter at the same place in ``dst``."""
    return F.translate(_col(c), src, dst)


def text_url(slug, base) -> Column:
    """Lyrics address of a slug: the lyrics site's base address followed by the slug."""
    return F.concat(_col(base), _col(slug))


def slugify(title) -> Column:
    """URL slug of a title, by the fixed rewrite sequence of the lyrics site."""
    s = trim_unicode(F.lower(_col(title)))
    for old, new in SLUG_STEPS:
        s = F.replace(s, F.lit(old), F.lit(new))
    return F.translate(s, SLUG_DELETED, "")
