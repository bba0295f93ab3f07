"""Company-name matching against product titles and review text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH_MODES = ("word", "substring", "regex")


def _as_col(value: Column | str) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def names_company(text: Column | str, company: Column | str, mode: str = "word") -> Column:
    """Whether a text names a company, ignoring case.

    ``word``: the lower-cased text contains the lower-cased name with a space
    on each side, so a name at the very start or end of a title does not
    count. ``substring``: the name anywhere, also inside a longer word.
    ``regex``: ``company`` is a pattern matched against the lower-cased text.
    The name is always taken literally except in ``regex`` mode. Null text
    never matches. ``company`` may be a column, for matching many companies
    in one pass.
    """
    t = F.lower(F.col(text) if isinstance(text, str) else text)
    if mode == "regex":
        if isinstance(company, Column):
            raise ValueError("regex mode takes a literal pattern")
        return t.rlike(company)
    name = F.lower(_as_col(company))
    if mode == "word":
        return F.contains(t, F.concat(F.lit(" "), name, F.lit(" ")))
    if mode == "substring":
        return F.contains(t, name)
    raise ValueError(f"unknown match mode {mode!r}; expected one of {', '.join(MATCH_MODES)}")
