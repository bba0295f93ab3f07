"""Tokenising expressions, all evaluated inside the JVM.

A token is a maximal run of characters that are not Unicode white space
(the White_Space property: tabs, newlines, no-break and other wide spaces
included), so no token is ever empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more Unicode White_Space characters: the separator between tokens.
SPACE_RUN = r"[\p{IsWhite_Space}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split(text: Column) -> Column:
    # Leading or trailing space leaves empty pieces; they are not tokens.
    # (array_remove is compiled; a filter lambda would run interpreted per token.)
    return F.array_remove(F.split(text, SPACE_RUN), "")


def raw_tokens(text: Column | str) -> Column:
    """Tokens of a text, case kept; null text gives a null array."""
    return _split(_col(text))


def tokens(text: Column | str) -> Column:
    """Lower-cased tokens of a text, punctuation kept."""
    return raw_tokens(F.lower(_col(text)))


def letter_words(text: Column | str) -> Column:
    """Tokens with every non-letter character deleted, lower-cased, empties dropped.

    ``Don't`` gives ``dont``; ``42`` gives nothing.
    """
    # Deleting every character that is neither a letter nor white space
    # before splitting equals deleting non-letters inside each token, in one
    # pass over the text instead of one per token.
    letters = F.regexp_replace(_col(text), r"[^\p{L}\p{IsWhite_Space}]", "")
    return _split(F.lower(letters))


# A token that starts with "#": a "#" at the start of the text or after white space,
# with the rest of its token.
_HASHTAG = r"(?<![^\p{IsWhite_Space}])#[^\p{IsWhite_Space}]*"
# A "#" that starts a token.
_LEADING_HASH = r"(?<![^\p{IsWhite_Space}])#"
# A run of characters that are neither letters, digits nor white space, ending a token.
_TRAILING_MARKS = r"[^\p{L}\p{N}\p{IsWhite_Space}]+(?![^\p{IsWhite_Space}])"


def hashtag_tokens(text: Column | str) -> Column:
    """Raw tokens that start with ``#``, exactly as written (``#Tag!`` stays, ``a#b`` is none)."""
    return F.regexp_extract_all(_col(text), F.lit(_HASHTAG), 0)


def mention_tokens(text: Column | str) -> Column:
    """Lower-cased tokens with one leading ``#`` and trailing non-alphanumerics removed.

    ``#Zentora!`` gives ``zentora``; ``Zentoraic`` stays ``zentoraic``.
    """
    # Done on the whole text, which equals doing it token by token: the first
    # pattern only matches a "#" that starts a token, the second only a run
    # that ends one. A token left empty matches no name.
    cleaned = F.regexp_replace(F.regexp_replace(F.lower(_col(text)), _LEADING_HASH, ""), _TRAILING_MARKS, "")
    return _split(cleaned)


def entity_tags(entities: Column | str = "entities") -> Column:
    """Tag texts of a tweet's extracted hashtags, in order, nulls removed."""
    texts = F.transform(_col(entities).getField("hashtags"), lambda h: h.getField("text"))
    return F.filter(texts, lambda t: t.isNotNull())
