"""Text column functions: white space, folding, titles, word counts.

All of them are built from Spark's own expressions (regular expressions,
``translate``, higher-order array functions), so they run inside
whole-stage code generation on the executors with no Python worker.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII tab to carriage
# return, the four information separators U+001C-U+001F, space, NEL,
# no-break space, Ogham space mark, U+2000-U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space and
# ideographic space.
WS_CLASS = ("\\t\\n\\x{0B}\\x{0C}\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}"
            "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}")
WS = f"[{WS_CLASS}]"
NON_WS = f"[^{WS_CLASS}]"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Strip Unicode white space at both ends (Spark's ``trim`` strips spaces only)."""
    return F.regexp_replace(col_of(c), f"^{WS}+|{WS}+$", "")


def is_blank(c) -> Column:
    """True when the text is null or has nothing but white space."""
    c = col_of(c)
    return c.isNull() | ~c.rlike(NON_WS)


def squash_space(c) -> Column:
    """Turn every run of white space into one space and trim the ends."""
    return F.regexp_replace(F.regexp_replace(col_of(c), f"{WS}+", " "), "^ | $", "")


def word_count(c) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(col_of(c), F.lit(f"{NON_WS}+"))


@functools.lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Characters whose canonical decomposition keeps exactly one ASCII
    character, paired with that character.  Built from ``unicodedata``."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        ascii_part = "".join(x for x in decomposed if ord(x) < 0x80)
        if len(ascii_part) == 1:
            src.append(ch)
            dst.append(ascii_part)
    return "".join(src), "".join(dst)


def fold_text(c) -> Column:
    """Accent-free lower-case search key.

    Canonical decomposition (NFD) followed by dropping every non-ASCII
    character keeps the ASCII base of accented letters ('ñ' -> 'n') and
    deletes what has none ('ß', '¿', emoji).  Spark has no normalisation
    function, so the decomposition is a ``translate`` table derived from
    ``unicodedata``.
    """
    src, dst = _fold_table()
    mapped = F.translate(col_of(c), src, dst)
    return F.lower(F.regexp_replace(mapped, "[^\\x{00}-\\x{7F}]", ""))


def fold_literal(text: str) -> str:
    """The same folding for a driver-side parameter such as a search query."""
    return unicodedata.normalize("NFD", text).encode("ascii", "ignore").decode().lower()


def title_from_path(c) -> Column:
    """Display title of a file path.

    The last '/' segment loses its last '.'-suffix, '_' and '-' become
    spaces, then every letter that starts the text or follows a non-letter
    is upper-cased and all other letters lower-cased (digits and apostrophes
    count as non-letters, unlike ``initcap``).
    """
    name = F.substring_index(col_of(c), "/", -1)
    stem = F.regexp_replace(name, "^(.+)\\.[^.]*$", "$1")
    spaced = F.translate(stem, "_-", "  ")
    runs = F.regexp_extract_all(spaced, F.lit("(\\p{L}+|[^\\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike("^\\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    return F.array_join(cased, "")


def utc_month(c) -> Column:
    """'yyyy-MM' of a timestamp in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(col_of(c), F.current_timezone()), "yyyy-MM")
