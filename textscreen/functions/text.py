"""Text cleaning and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sha2,
    substring,
    unhex,
    when,
)

from textscreen.settings import MAX_TOKENS, MIN_TEXT_LENGTH

# Unicode White_Space and the separators U+001C-001F. By default, Spark only trims spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# ASCII control characters except tab, LF and CR. Java's regex engine checks this class once per
# character, whereas a list of ranges would need one check per range.
CONTROL_PATTERN = r"\p{Cntrl}(?<![\t\n\r])"
WORD_PATTERN = r"[\p{L}\p{N}]+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    whitespace = lit(WHITE_SPACE)
    left_trimmed = ltrim(text, whitespace)
    # rtrim scans the whole string, so skip it when the last byte is a visible ASCII character.
    ends_with_visible = substring(left_trimmed.cast("binary"), -1, 1).between(
        b"!", b"~"
    )
    return when(ends_with_visible, left_trimmed).otherwise(
        rtrim(left_trimmed, whitespace)
    )


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or only whitespace, or null for null input."""
    return ltrim(text, lit(WHITE_SPACE)) == ""


def clean(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, then remove control characters.

    This is not idempotent: a space after a leading control character remains after the first
    pass. Every job applies it exactly once.
    """
    return regexp_replace(strip(text), CONTROL_PATTERN, "")


def truncate(text: Column | str, length: int) -> Column:
    """Keep the first ``length`` code points."""
    return substring(text, 1, length)


def has_min_length(text: Column | str) -> Column:
    """Return whether cleaned text meets the minimum training length, or false for null input."""
    return coalesce(F.length(text) >= MIN_TEXT_LENGTH, lit(False))


def words(text: Column | str, max_words: int = MAX_TOKENS) -> Column:
    """Tokenize text into its first ``max_words`` lowercase alphanumeric words, in order."""
    return F.slice(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0), 1, max_words)


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash to shuffle in place of text when only equality matters."""
    return unhex(sha2(text, 256))
