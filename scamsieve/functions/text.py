"""Text expressions: outer-whitespace strip, control-character removal, cut, tokens.

All of these are built-in Spark expressions (Java regular expressions), so they
run inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace code points a Python ``str.strip()`` removes: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000. Spark's ``trim`` removes only spaces, so ``btrim`` is given
# the whole set.
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
              *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# ASCII control characters deleted by cleaning: all but tab, LF and CR.
CONTROL_CHARS = "".join(chr(c) for c in [*range(0x00, 0x09), 0x0B, 0x0C, *range(0x0E, 0x20), 0x7F])

# A token is a maximal run of letters and digits, or one character of any other
# category except separators (Z) and control/format/unassigned (C).
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\p{Z}\p{C}]"

# What follows the start of a link, up to the end of its host; a match takes the start alone,
# so that a link within a link is found too.
LINK_PATTERN = rf"(?i)https?://(?=([^/\\?#{WHITESPACE_CHARS}]*))"

# A link up to the end of its host (group 1), then the rest of it; a word that holds a digit. The
# second starts only where a word does, so that a long word is read once.
LINK_DETAILS = f"(https?://[^/?#{WHITESPACE_CHARS}]*)[^{WHITESPACE_CHARS}]*"
NUMBER_WORD = f"(?<![^{WHITESPACE_CHARS}])[^0-9{WHITESPACE_CHARS}]*[0-9][^{WHITESPACE_CHARS}]*"

# Two of the model's 256 positions hold special tokens.
DEFAULT_MAX_TOKENS = 254
DEFAULT_MAX_CHARS = 512
MIN_TEXT_CHARS = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(text: Column | str) -> Column:
    """Remove leading and trailing runs of whitespace code points; null stays null.

    ``btrim`` only walks the two ends of the string, unlike a regular expression.
    """
    return F.btrim(_col(text), F.lit(WHITESPACE_CHARS))


def delete_controls(text: Column | str) -> Column:
    """Delete ASCII control characters other than tab, LF and CR (one pass)."""
    return F.translate(_col(text), CONTROL_CHARS, "")


def clean_text(text: Column | str) -> Column:
    """Strip outer whitespace, then delete control characters (in that order).

    The order matters and the result is not idempotent: NUL followed by
    ``" hello!"`` keeps its leading space.
    """
    return delete_controls(strip_outer(text))


def truncate(text: Column | str, max_chars: int = DEFAULT_MAX_CHARS) -> Column:
    """First ``max_chars`` code points; shorter texts and nulls are unchanged."""
    return F.substring(_col(text), 1, max_chars)


def long_enough(text: Column | str, min_chars: int = MIN_TEXT_CHARS) -> Column:
    """True when the text has more than ``min_chars`` code points (null is false)."""
    return F.coalesce(F.length(_col(text)) > F.lit(min_chars), F.lit(False))


def tokens(text: Column | str, max_tokens: int | None = DEFAULT_MAX_TOKENS) -> Column:
    """Lower-cased word and symbol tokens in order, at most ``max_tokens``.

    Null text gives null; empty or blank text gives an empty array.
    """
    found = F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), F.lit(0))
    if max_tokens is None:
        return found
    return F.slice(found, 1, max_tokens)


def tokens_sql(text_sql: str, max_tokens: int | None = DEFAULT_MAX_TOKENS) -> str:
    """The same tokenisation as a SQL expression, for SQLTransformer stages."""
    found = f"regexp_extract_all(lower({text_sql}), r'{TOKEN_PATTERN}', 0)"
    return found if max_tokens is None else f"slice({found}, 1, {max_tokens})"


def excerpt(text: Column | str, max_chars: int = 100, marker: str = "...") -> Column:
    """First ``max_chars`` code points, plus ``marker`` only when the text is longer."""
    t = _col(text)
    return F.concat(
        F.substring(t, 1, max_chars),
        F.when(F.length(t) > max_chars, F.lit(marker)).otherwise(F.lit("")),
    )


def link_hosts(text: Column | str) -> Column:
    """Distinct lower-case hosts of the http and https links in a text, without user names,
    ports and trailing dots. Null text gives null."""

    def host(authority: Column) -> Column:
        named = F.regexp_replace(authority, "(?s)^.*@", "")
        return F.rtrim(F.lower(F.regexp_extract(named, r"^[\p{L}\p{N}._-]+", 0)), F.lit("."))

    found = F.transform(F.regexp_extract_all(_col(text), F.lit(LINK_PATTERN), F.lit(1)), host)
    return F.array_distinct(F.filter(found, lambda h: h != ""))


def wording(text: Column | str) -> Column:
    """What is left of a text when the details that senders vary are taken out.

    The text is cleaned and lower-cased, links end with their host, each word that holds a digit
    becomes ``#``, and white space becomes single blanks. Null text gives null.
    """
    plain = F.regexp_replace(F.lower(clean_text(text)), LINK_DETAILS, "$1")
    plain = F.regexp_replace(plain, NUMBER_WORD, "#")
    return F.trim(F.regexp_replace(plain, f"[{WHITESPACE_CHARS}]+", " "))
