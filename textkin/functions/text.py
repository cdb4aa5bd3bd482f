"""Column expressions for word counts, tokenization and the minimum document length filter."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 50

# Unicode whitespace and the four ASCII separator control characters.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
# Two or more letters, numbers or underscores.
_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text, F.lit(f"[^{_WHITESPACE_CHARS}]+")), F.lit(0)
    ).cast("long")


def char_count(text: Column | str = "text") -> Column:
    """Count Unicode code points, returning 0 for null."""
    return F.coalesce(F.length(text), F.lit(0)).cast("long")


def has_min_words(text: Column | str = "text") -> Column:
    """Return whether ``word_count(text) >= MIN_WORDS``, short-circuiting once that many words have matched."""
    min_words_pattern = (
        f"^(?:[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]++){{{MIN_WORDS}}}"
    )
    return F.coalesce(F.regexp_like(text, F.lit(min_words_pattern)), F.lit(False))


def full_text(title: Column | str = "title", text: Column | str = "text") -> Column:
    """Concatenate title and text with a single space, treating nulls as empty strings."""
    return F.concat_ws(" ", F.coalesce(title, F.lit("")), F.coalesce(text, F.lit("")))


def tokenize(text: Column | str) -> Column:
    """Extract lowercase tokens in order. Punctuation separates tokens and is never part of one."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)
