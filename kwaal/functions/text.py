"""Column expressions for message text: cleaning predicates, masking and tokens.

All patterns are Java regular expressions evaluated inside the JVM, so the
text steps stay in whole-stage code generation. A "word character" is a
Unicode letter or number (categories L and N) or an underscore; combining
marks are not word characters, so text in decomposed form splits at them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHAR = r"[\p{L}\p{N}_]"

# A token: word characters, at most one hyphen, then more word characters.
TOKEN_LITERAL = r"[\p{L}\p{N}_]+-?[\p{L}\p{N}_]*"

# The documented tokenizer also keeps one inner apostrophe: isn't, z'n.
TOKEN_DOCUMENTED = r"[\p{L}\p{N}_]+(?:'[\p{L}\p{N}_]+)?-?[\p{L}\p{N}_]*"

# Links and mentions blanked from the working copy before tokenising.
# "Space" is Unicode white space plus the information separators U+001C..U+001F.
STRIP_LINKS_MENTIONS = r"(?U)(?:https?://|@)[^\s\x{1c}-\x{1f}]+"

# A mention: '@' then a maximal run of word characters (also inside e-mail addresses).
MENTION = r"@([\p{L}\p{N}_]+)"

# The documented retweet rule: the text starts with the word RT, in any case.
RETWEET_DOCUMENTED = r"(?iU)^\s*rt(?![\p{L}\p{N}_])"

CLEANER_MODES = ("literal", "documented")


def _check_mode(mode: str) -> None:
    if mode not in CLEANER_MODES:
        raise ValueError(f"mode must be one of {CLEANER_MODES}, got {mode!r}")


def text_or_empty(col: Column) -> Column:
    """The text, with a missing text read as the empty string."""
    return F.coalesce(col, F.lit(""))


def is_retweet(col: Column, mode: str = "literal") -> Column:
    """True where the cleaner drops the text as a retweet.

    literal: the lower-cased text contains the letters ``rt`` anywhere (so
    ``sport`` and ``koorts`` go too). documented: only a leading word ``RT``.
    """
    _check_mode(mode)
    text = text_or_empty(col)
    if mode == "literal":
        return F.lower(text).contains("rt")
    return text.rlike(RETWEET_DOCUMENTED)


def has_link(col: Column, mode: str = "literal") -> Column:
    """True where the cleaner drops the text for a link.

    literal: the text contains ``http`` (case-sensitive). documented: links
    are kept, so this is always false.
    """
    _check_mode(mode)
    if mode == "literal":
        return text_or_empty(col).contains("http")
    return F.lit(False)


def strip_links_mentions(col: Column) -> Column:
    """Working copy of a (lower-cased) text with links and mentions blanked."""
    return F.regexp_replace(col, STRIP_LINKS_MENTIONS, " ")


def token_pattern(mode: str = "literal") -> str:
    _check_mode(mode)
    return TOKEN_LITERAL if mode == "literal" else TOKEN_DOCUMENTED


def tokens(col: Column, mode: str = "literal") -> Column:
    """Ordered tokens of a text (repeats kept); an empty array for null text."""
    return F.regexp_extract_all(
        text_or_empty(col), F.lit(token_pattern(mode)), F.lit(0)
    )


def message_words(col: Column, mode: str = "literal") -> Column:
    """Lower-case, blank links and mentions, then split into tokens."""
    return tokens(strip_links_mentions(F.lower(col)), mode)
