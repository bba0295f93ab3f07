"""Repair of damaged conversations at the least cost, by an auction for shortest paths.

A sound conversation opens with at most one system turn and then goes from user
to assistant and back, ending with the assistant. Each turn may be kept, given
the other role or deleted, and empty turns may be put in anywhere. What may
follow depends only on the role before, so all repairs are paths over a lattice
with four nodes for each turn.

A path grows from each node towards the turns behind, whose prices are settled.
Where its last node has a lower price than any way on asks for, the price goes
up and the path draws back by one node; else it goes on by the best arc. At the
end, a node's price is its distance to the end of the conversation, and just
the arcs of cheapest repairs are tight. A walk over tight arcs that takes the
first letter in order at each node gives the repair that comes first of them.

Prices count from the lowest of their turn, so they take few values, and each
step is worked out once. One task walks through a conversation, as one value
holds its edits; it keeps a few bytes for each turn, and no texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# The state that a role leads to; a role without an entry may not follow.
_FOLLOWS = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_MAY_END = (_START, _ASSISTANT)
_SPACES = " \t\n\x0b\x0c\r"
_BATCH_ROWS = 1000
_BATCH_CHARS = 1 << 20


def _arcs(state: int, turn: tuple[str, str | None] | None) -> list[tuple[str, int, bool, int]]:
    """Ways on from a state before ``turn`` (role's initial and fault), or before the end for None.

    Each is ``(letter, cost, whether it passes the turn, state)``, in the order of their letters.
    """
    inserts = [(INSERT, INSERT_COST, False, to) for role, to in _FOLLOWS[state].items() if role in ROLES]
    if turn is None:
        return ([("", 0, True, state)] if state in _MAY_END else []) + inserts
    initial, fault = turn
    arcs = [(DELETE, DELETE_COST, True, state), *inserts]
    if fault in (None, "truncated"):
        more = TRUNCATED_COST if fault else 0
        arcs += [(KEEP, more, True, to) for role, to in _FOLLOWS[state].items() if role == initial]
        arcs += [(REROLE, REROLE_COST + more, True, to) for role, to in _FOLLOWS[state].items() if role in ROLES and role != initial]
    return arcs


@lru_cache(maxsize=100_000)
def settle(turn: tuple[str, str | None] | None, behind: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple[tuple[tuple[str, int], ...], ...]]:
    """Prices before a turn, given those behind it.

    Returns the lowest price, all four less that one, and for each state the
    steps up to behind the turn: letters, each with the state it leads to.
    """
    prices = [0] * len(_FOLLOWS)
    ways = [_arcs(state, turn) for state in range(len(prices))]
    asked = lambda arc: arc[1] + (behind if arc[2] else prices)[arc[3]]
    for origin in range(len(prices)):
        path = [origin]
        while True:
            best = min(ways[path[-1]], key=asked)
            if prices[path[-1]] < asked(best):
                prices[path[-1]] = asked(best)
                path = path[:-1] or path
            elif best[2]:
                break
            else:
                path.append(best[3])
    routes = []
    for state in range(len(prices)):
        steps, passed = [], False
        while not passed:
            letter, _, passed, state = next(arc for arc in ways[state] if asked(arc) == prices[state])
            steps.append((letter, state))
        routes.append(tuple(steps))
    lowest = min(prices)
    return lowest, tuple(p - lowest for p in prices), tuple(routes)


def cheapest_edits(turns: list[tuple[str, str | None]]) -> Iterator[tuple[tuple[str, int], ...]]:
    """The steps of the cheapest repair at each turn, given as role's initial and fault, and at the end."""
    prices, routes = (0,) * len(_FOLLOWS), []
    for turn in chain([None], reversed(turns)):
        _, prices, route = settle(turn, prices)
        routes.append(route)
    state = _START
    while routes:
        steps = routes.pop()[state]
        state = steps[-1][1]
        yield steps


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema, text: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; ``text`` is the place of a column with long texts."""
    held, chars = [], 0
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
    for row in rows:
        held.append(row)
        chars += len(row[text] or "") if text is not None else 0
        if len(held) >= _BATCH_ROWS or chars >= _BATCH_CHARS:
            yield pack()
            held, chars = [], 0
    if held:
        yield pack()


_LEGAL = {"su", "ua", "au"}
_COST = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}


def _repaired(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of one conversation; its turns come twice, first without and then with their texts."""
    kinds, turns, edits = {}, [], None
    position, before, last = 0, None, None
    for _, with_text, turn, _, role, text, initial, fault, _ in rows:
        if not with_text:
            # One tuple for each kind of turn, however many turns there are.
            turns.append(kinds.setdefault((initial, fault), (initial, fault)))
            continue
        edits = edits or zip(cheapest_edits(turns), [*turns, None], strict=True)
        steps, (initial, fault) = next(edits)
        for letter, state in steps:
            if letter == INSERT:
                yield conv_id, position, letter, INSERT_COST, None, None, 0, False, ROLES["ua"[state == _ASSISTANT]], ""
            else:
                gap = turn - before - 1 if None not in (turn, before) and turn != before else 0
                illegal = last is not None and last + initial not in _LEGAL
                cost = _COST[letter] + (TRUNCATED_COST if fault == "truncated" and letter != DELETE else 0)
                role = ROLES["ua"[state == _ASSISTANT]] if letter == REROLE else role
                yield conv_id, position, letter, cost, turn, fault, gap, illegal, role, text
            position += 1
        before, last = turn, initial
    steps, _ = next(edits)
    for at, (letter, state) in enumerate(steps):
        if letter:
            yield conv_id, position + at, letter, INSERT_COST, None, None, 0, False, ROLES["ua"[state == _ASSISTANT]], ""


def _last_sign(text: Column) -> Column:
    return F.right(F.rtrim(text, F.lit(_SPACES)), F.lit(1))


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, in order.

    ``turns`` has ``conv_id, turn, role, text``. A turn is blank (no text but
    ASCII white space), a duplicate (role and text came earlier) or truncated
    (its last other character is none of ``.!?``); the first that holds is its
    ``fault``. Blank and duplicate turns are deleted. Edits cost: keep 0, rerole
    1, delete 2, insert an empty turn 5; a truncated turn that stays, 5 more. Of
    equally cheap repairs, the one with the first letters in ASCII order is taken.

    Returns one row for each edit: ``conv_id, position`` (from 0), ``edit``
    (``K``, ``R``, ``D`` or ``I``), ``cost, turn, fault, gap`` (turn numbers
    missing before it), ``illegal`` (its role may not follow the one before),
    ``role`` and ``text``. The rows of a conversation lie together in one
    partition, in order.

    Turns go by number, null first; turns of one number by role and a digest of
    the text. A null role or text is empty. Turns with a null ``conv_id`` are one
    conversation. Other columns are ignored.
    """
    given = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    given = given.withColumn("digest", F.md5(F.col("text").cast("binary")))
    sign = _last_sign(F.col("text"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    light = given.select("conv_id", "turn", "digest", "role", sign.alias("sign")).withColumn("again", earlier)
    fault = F.when(F.col("sign") == "", "blank").when(F.col("again"), "duplicate").when(~F.col("sign").isin(*".!?"), "truncated")
    nothing = F.lit(None).cast("string")
    initial = F.left("role", F.lit(1))
    marks = light.select("conv_id", F.lit(False).alias("with_text"), "turn", "digest", "role", nothing.alias("text"), initial.alias("initial"), fault.alias("fault"), "again")
    texts = given.select("conv_id", F.lit(True).alias("with_text"), "turn", "digest", "role", "text", nothing.alias("initial"), nothing.alias("fault"), F.lit(False).alias("again"))
    order = ["conv_id", "with_text", F.asc_nulls_first("turn"), "role", "digest", "again"]
    walked = marks.unionByName(texts).repartition("conv_id").sortWithinPartitions(*order)
    schema = StructType.fromDDL("conv_id string, position long, edit string, cost long, turn long, fault string, gap long, illegal boolean, role string, text string")
    schema["conv_id"].dataType = turns.schema["conv_id"].dataType
    arrow = to_arrow_schema(schema)

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = (row for conv_id, rows in groupby(_rows(batches), itemgetter(0)) for row in _repaired(conv_id, rows))
        return _batches(edits, arrow, text=-1)

    return walked.mapInArrow(walk, schema)


def _reported(conv_id: object, edits: Iterator[tuple]) -> tuple:
    counts = dict.fromkeys(("gap", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    audit, digest, begun = [], hashlib.sha256(), False
    for _, _, edit, cost, _, fault, gap, illegal, role, text in edits:
        audit.append(edit)
        for name, more in (("gap", gap), ("illegal", illegal), ("cost", cost), *([(fault, 1)] if fault else [])):
            counts[name] += more
        if edit != DELETE:
            digest.update(("\n" * begun + f"{role}:{text}").encode())
            begun = True
    return conv_id, *counts.values(), "".join(audit), digest.hexdigest()


def report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``'s result, which must come straight from there, in order.

    Returns ``conv_id, gaps`` (missing turn numbers), ``blank, duplicate,
    truncated`` (turns by fault), ``illegal`` (turns whose role may not follow
    the one before), ``cost, audit`` (the letters of all edits) and
    ``repaired_sha256``, the digest of the lines ``role:text`` that remain.
    """
    schema = StructType.fromDDL("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    schema["conv_id"].dataType = repaired.schema["conv_id"].dataType
    arrow = to_arrow_schema(schema)

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_reported(conv_id, edits) for conv_id, edits in groupby(_rows(batches), itemgetter(0))), arrow, text=-2)

    return repaired.mapInArrow(walk, schema)
