"""Secret scans with a trigram index, in DataFrame operations only.

Every rule is a regular expression. From its fixed parts follows which
trigrams a matching text must contain: a choice of sets, each needed as a whole
(``api_?key`` needs all trigrams of ``apikey`` or all of ``api_key``). The index
lists, for each trigram that some rule needs, the documents that contain it.
Intersecting those lists gives a rule's candidates, and only they are searched
with its expression. A rule without a fixed trigram is searched in every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` finds it, if ``group`` of the match has ``least`` characters or more."""

    kind: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    least: int = 0

    @property
    def expression(self) -> str:
        return f"(?i){self.pattern}" if self.ignore_case else self.pattern


# Assigned passwords and keys, cloud access key ids, and long hexadecimal numbers. A run that is long enough is
# matched as a whole either way, so the two last carry their least length in the pattern.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Secrets that carry a mark of their own: key files, signed web tokens, bearer headers, code host and chat tokens.
MARKED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("bearer", r"bearer\x20+([A-Za-z0-9._~+/=-]+)", True, 1, 20),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MARKED_RULES
REDACTED = "[secret]"
_GAP = "\0"
# Sets of characters up to this size count as a choice of letters, and so many choices are told apart at most.
_MOST_LETTERS = 8
_MOST_CHOICES = 64


def _fixed_parts(nodes: Sequence) -> set[str]:
    """The texts a parsed expression can stand for, with a gap for each part that is not fixed."""
    texts = {""}
    for name, value in nodes:
        kind = str(name)
        if kind == "LITERAL":
            own = {chr(value)}
        elif kind == "IN" and len(value) <= _MOST_LETTERS and all(str(x) == "LITERAL" for x, _ in value):
            own = {chr(x) for _, x in value}
        elif kind == "SUBPATTERN":
            own = _fixed_parts(value[3])
        elif kind == "BRANCH":
            own = set().union(*map(_fixed_parts, value[1]))
        elif kind == "MAX_REPEAT" and value[0] > 0:
            own = {x + _GAP * (value[1] > 1) for x in _fixed_parts(value[2])}
        elif kind == "MAX_REPEAT" and value[1] == 1:
            own = {"", *_fixed_parts(value[2])}
        else:
            own = {_GAP}
        own = {_GAP} if any(_GAP in x for x in own) and "" in own or len(own) * len(texts) > _MOST_CHOICES else own
        texts = {a + b for a in texts for b in own}
    return texts


def needed_trigrams(rule: Rule) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a match contains all trigrams of one of them. None: any text may match."""
    choices = []
    for text in _fixed_parts(re._parser.parse(rule.pattern)):
        runs = text.lower().split(_GAP)
        choices.append({run[i : i + 3] for run in runs for i in range(len(run) - 2)})
    choices = sorted({frozenset(c) for c in choices}, key=lambda c: (len(c), sorted(c)))
    return [c for i, c in enumerate(choices) if not any(less <= c for less in choices[:i])] if all(choices) else []


def _key() -> Column:
    """Joins rows with what was found for them; rows without id are told apart by text."""
    return F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """For each trigram the documents that contain it in any case: ``trigram, key``."""
    known = F.array(*map(F.lit, sorted(trigrams)))
    found = F.transform(F.array(F.lower("text")), lambda text: F.filter(known, lambda t: F.contains(text, t)))[0]
    return docs.select(_key().alias("key"), F.explode(found).alias("trigram"))


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rules each document may match, by its trigrams: ``key, rules``; documents without any are left out."""
    needs = [(r.kind, n, t, len(c)) for r in rules for n, c in enumerate(needed_trigrams(r)) for t in sorted(c)]
    queries = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(("rule", "choice", "trigram", "size"), x, strict=True)]) for x in needs])
    wanted = docs.sparkSession.range(1).select(F.explode(queries).alias("q")).select("q.*")
    return (
        trigram_postings(docs, {t for _, _, t, _ in needs})
        .join(F.broadcast(wanted), "trigram")
        .groupBy("key", "rule", "choice", "size")
        .agg(F.count_distinct("trigram").alias("found"))
        .filter(F.col("found") == F.col("size"))
        .groupBy("key")
        .agg(F.collect_set("rule").alias("rules"))
    )


def _matches(rule: Rule, order: int) -> Column:
    """Where the rule matches ``text``: begin, order, end (exclusive) and kind, counted in characters."""
    pattern = F.lit(rule.expression)
    found = F.arrays_zip(
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("all"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
        F.split("text", rule.expression, -1).alias("before"),
    )
    span = "struct<start:int,rank:int,end:int,kind:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["before"])
        end = begin + F.coalesce(F.length(match["all"]), F.lit(0))
        own = F.struct(begin.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        good = F.length(match["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], F.array(own))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(found, start, step, lambda state: state["spans"])


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``start, end, rank, kind``, by start and then by order of the rules.

    Matches of one rule do not overlap, those of different rules may. Null and
    empty texts have none. Repeated rows are searched each; a column named
    ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    indexed = [r for r in rules if needed_trigrams(r)]
    may = candidates(docs, indexed).select(F.col("key").alias("_secret_key"), F.col("rules").alias("_secret_rules"))
    own = [F.col(c) for c in docs.columns]
    joined = docs.withColumn("_text_key", _key()).join(may, F.col("_text_key") == F.col("_secret_key"), "left")
    spans = []
    for order, rule in enumerate(rules):
        worth = F.array_contains("_secret_rules", rule.kind) if rule in indexed else F.col("text").rlike(rule.expression)
        spans.append(F.when(worth, _matches(rule, order)).otherwise(F.array()))
    in_order = F.transform(F.array_sort(F.concat(*spans)), lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "rank", "kind")]))
    return joined.select(*own, in_order.alias("secrets"))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``REDACTED``; overlapping secrets become one."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        fresh = F.concat(state["out"], gap, F.lit(REDACTED))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], fresh).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    clean = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, step, rest)).otherwise(F.col("text"))
    found = find_secrets(docs, rules)
    return found.select(*[clean.alias(c) if c == "text" else F.col(c) for c in docs.columns])
