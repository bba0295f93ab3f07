"""Misspelt names in texts, by a deletion neighbourhood.

Two words are at most one edit apart only if they are equal after each lost at
most one character. So every word and every name is joined by its forms with one
character less, an equality join instead of a comparison of all words with all
names, and what meets is then measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTER_RUN = r"\p{L}+"


def shortened(word: str) -> Column:
    """A word, which must not be empty, and every distinct form of it with one character less."""
    less = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.overlay(F.col(word), F.lit(""), i, F.lit(1)))
    return F.array_distinct(F.concat(F.array(word), less))


def misspelt_names(titles: DataFrame, names: DataFrame) -> DataFrame:
    """``asin, word, company`` for each word of a title that is a company's name but for one edit.

    A word is a run of letters. Words and names are compared in lower case, by
    characters; an edit puts in, leaves out or replaces one. A word that is some
    company's name misspells none. ``titles`` has ``asin, title``.
    """
    names = names.select("company", F.lower("company").alias("name")).filter("name <> ''").distinct()
    longest = names.agg(F.max(F.length("name"))).first()[0] or 0
    words = titles.select("asin", F.explode(F.regexp_extract_all(F.lower("title"), F.lit(LETTER_RUN), 0)).alias("word"))
    # Longer words are near no name, and have many forms.
    words = words.filter(F.length("word") <= longest + 1).distinct()
    forms = words.select("word").distinct().join(names.select(F.col("name").alias("word")), "word", "left_anti")
    near = (
        forms.select("word", F.explode(shortened("word")).alias("form"))
        .join(names.select("company", "name", F.explode(shortened("name")).alias("form")), "form")
        .filter(F.levenshtein("word", "name") == 1)
        .select("word", "company")
        .distinct()
    )
    return words.join(near, "word").select("asin", "word", "company")
