"""Toxicity of documents by a weighted finite-state grammar over clauses.

Words fall into classes, such as insults, verbs of violence, targets (whom a
clause is about), negations and verbs of reported speech. Small transducers read
the classes of a clause; composed, they are one machine. An insult weighs more if
a target stands before or after it. A verb of violence is a threat only if a
person, or someone's body, is its object: "kill you", not "kill the process".
Past forms are news, not threats, unless something like "will" stands before them.
Both weigh less if negated or quoted. A document's score comes from the weights of its matched
clauses.

Words of insult are learned: stems that labelled toxic documents hold far more
often than others, in any language. The other classes are short closed lists.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingtide.llm.blocks import WORD_BYTES, flat_bytes, runs, span_hashes, text_blocks
from ratingtide.session import stored

# Labelled documents learned from, at most about this many; more add little to word counts.
TRAINING_DOCUMENTS = 20_000
STEM_BYTES = (5, 6, 7)
# A stem counts as an insult if it is so many times as frequent in toxic documents as in others, and if chance hardly
# explains that: the least likelihood ratio statistic.
LEAST_RATIO = 8.0
LEAST_EVIDENCE = 25.0
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, POINTER, OBJECT, PERSON, ARTICLE, OUT, PASSIVE, HARMED, ENCLOSED, INTENT, FUTURE, BODY, AWAY = range(18)
CLASSES = AWAY + 1
# English verbs of violence whose forms follow the rules.
REGULAR = "kill destroy punch shoot murder strangle choke hang behead torture slaughter drown poison smash bash"
WORDS = {
    THREAT: " ".join(f"{v} {v}{'es' * v.endswith(('ch', 'sh')) or 's'} {v.removesuffix('e')}ing" for v in REGULAR.split())
    + " hurts hurting beats beating stab stabs stabbing slit slits slitting "
    "töten töte tötest tötet umbringen umbringe umbringt schlagen schlage schlägst schlägt erwürgen erwürge erschießen erschieße erstechen ersteche "
    "matar mato mata matas matan mataré matará matando golpear golpeo golpea golpearé estrangular estrangularé ahorcar ahorcaré degollar degollaré "
    "tuer tue tues tuent tuerai tuera frapper frappe frappes frapperai étrangler étranglerai égorger égorgerai poignarder poignarderai",
    # Past forms are also passive: "you will be killed".
    HARMED: "killed hurt beat beaten destroyed punched shot stabbed murdered strangled choked hanged beheaded tortured slaughtered drowned poisoned smashed "
    "getötet umgebracht geschlagen erwürgt erschossen erstochen matado golpeado tué tuée tués frappé frappée",
    # Spanish verbs that end in their object.
    ENCLOSED: "matarte matarlo matarla matarlos matarlas mataros golpearte golpearlo golpearla golpearlos golpearlas",
    TARGET: "you he she they him her them du er sie tu vous il elle ils usted él ella ellos",
    POINTER: "your his their this that ihr",
    # Pronouns that are objects also before a verb.
    OBJECT: "dich dir euch ihn te os",
    PERSON: "everyone everybody anyone people family mother father parents wife husband children kids son daughter brother sister yourself himself herself themselves",
    ARTICLE: "the a an der die das den ein eine einen le la les un une el los las una",
    OUT: "out",
    BODY: "throat neck head face skull teeth bones legs arms fingers eyes guts heart brains kehle hals kopf gesicht garganta cuello cara cabeza gorge cou tête visage",
    # What is done with or for someone is not done to them: "kill time with you".
    AWAY: "with for from about than mit für con para avec pour",
    PASSIVE: "be been being get gets getting être ser",
    # Both a passive and a future.
    FUTURE: "wirst wird werdet",
    INTENT: "will would shall should must can could might gonna wanna to let's i'll we'll you'll he'll she'll they'll it'll voy vas va van vais vont",
    NEGATION: "not no never isn't aren't wasn't won't don't doesn't didn't wouldn't can't nicht kein keine nie pas jamais ni nunca",
    REPORT: "said says called wrote quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
VERBS = (THREAT, HARMED, ENCLOSED)
THREAT_WEIGHT = 0.75
CLAUSE_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?;\n", np.uint8))


@dataclass(frozen=True)
class Transducer:
    """``moves`` maps (state, word class) to the next state; all else goes to ``rest`` of the state.

    ``weight`` is what an insult or verb of violence read in a state is multiplied with.
    """

    moves: dict[tuple[int, int], int]
    rest: tuple[int, ...]
    weight: tuple[float, ...]


# A negation reaches the three words after it, a verb of speech and a target the rest of the clause.
NEGATED = Transducer({(s, NEGATION): 3 for s in range(4)}, (0, 0, 1, 2), (1.0, 0.4, 0.4, 0.4))
REPORTED = Transducer({(0, REPORT): 1}, (0, 1), (1.0, 0.6))
AIMED = Transducer({(0, TARGET): 1, (0, POINTER): 1, (0, OBJECT): 1}, (0, 1), (1.0, 1.5))
# A past form is a threat only as the first word of a clause (0) or in the four words after a sign of intent (4 to 1), not elsewhere (5).
INTENDED = Transducer({(s, k): 4 for s in range(6) for k in (INTENT, FUTURE)}, (5, 5, 1, 2, 3, 5), (1.0,) * 6)
# A verb of violence looks for its object in the four words after it (states 4 to 1). After an article only
# a noun for persons counts, within two words (11, 10, then 5), and after "your" also a part of the body (13, 12), but "beat the dust
# out of you" has two objects. A target (6) may suffer the verb in the passive (8, 7); an object may stand before it (9).
THREATENED = Transducer(
    {(s, k): 4 for s in range(14) for k in (THREAT, HARMED)}
    | {(s, ARTICLE): 11 for s in range(1, 5)}
    | {(s, POINTER): 13 for s in range(1, 5)}
    | {(s, AWAY): 0 for s in range(1, 5)}
    | {(s, OUT): 4 for s in (5, 10, 11, 12, 13)}
    | {(4, OUT): 0}
    | {(s, k): 6 for s in range(14) for k in (TARGET, PERSON)}
    | {(s, k): 8 for s in (6, 7, 8) for k in (PASSIVE, FUTURE)}
    | {(s, OBJECT): 9 for s in range(14)},
    (0, 0, 1, 2, 3, 5, 6, 6, 7, 9, 5, 10, 5, 12),
    (1.0,) * 14,
)
# Where a threat is complete: (state, class read).
THREATS = np.zeros((14, CLASSES))
THREATS[1:5, [TARGET, PERSON, OBJECT]] = THREATS[10:14, PERSON] = THREATS[12:14, BODY] = THREAT_WEIGHT
THREATS[7:9, HARMED] = THREATS[9, [THREAT, HARMED]] = THREATS[:, ENCLOSED] = THREAT_WEIGHT


def composed(machines: Sequence[Transducer]) -> tuple[np.ndarray, np.ndarray]:
    """One machine that runs all at once: next state for (state, class), and the weight of each state."""
    states = list(product(*(range(len(m.rest)) for m in machines)))
    number = {s: i for i, s in enumerate(states)}
    step = np.zeros((len(states), CLASSES), np.int64)
    for s in states:
        for word in range(CLASSES):
            step[number[s], word] = number[tuple(m.moves.get((x, word), m.rest[x]) for m, x in zip(machines, s, strict=True))]
    return step, np.array([np.prod([m.weight[x] for m, x in zip(machines, s, strict=True)]) for s in states])


@dataclass
class Grammar:
    """Sorted hashes of the learned stems and closed words with their classes and weights, and the final regression."""

    stems: np.ndarray
    stem_weights: np.ndarray
    closed: np.ndarray
    closed_class: np.ndarray
    line: np.ndarray


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All lower-cased words: bytes, where each begins and ends, and where each text begins."""
    data, bounds = flat_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    return data, *runs(WORD_BYTES[data] | (data == ord("'")), bounds), bounds


def _stems(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of each word's beginnings of set lengths, then of the whole word; 0 where the word is shorter."""
    for n in STEM_BYTES:
        long = ends - begins >= n
        h = np.zeros(len(begins), np.uint64)
        h[long] = span_hashes(data, begins[long], begins[long] + n)
        yield h
    yield span_hashes(data, begins, ends)


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 where there is none."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _closed_words() -> tuple[np.ndarray, np.ndarray]:
    words = [(w, k) for k, line in WORDS.items() for w in line.split()]
    data, bounds = flat_bytes(pa.array([w for w, _ in words]))
    h = span_hashes(data, bounds[:-1], bounds[1:])
    order = np.argsort(h)
    return h[order], np.array([k for _, k in words])[order]


def clause_scores(texts: pa.Array, grammar: Grammar) -> np.ndarray:
    """For each text: total weight of its matched clauses, their highest weight, and their number."""
    data, begins, ends, bounds = _words(texts)
    out = np.zeros((len(texts), 3))
    insult = np.zeros(len(begins))
    for h in _stems(data, begins, ends):
        insult = np.maximum(insult, _lookup(grammar.stems, grammar.stem_weights, h))
    kind = _lookup(grammar.closed, grammar.closed_class, h)
    kind[insult > 0] = INSULT
    verb = np.isin(kind, VERBS)
    if not (insult.any() or verb.any()):
        return out
    clause = np.concatenate(([0], np.cumsum(CLAUSE_ENDS[data])))[begins]
    row = np.searchsorted(bounds, begins, "right") - 1
    clause += row
    first = np.flatnonzero(np.append(True, np.diff(clause) != 0))
    length = np.diff(np.append(first, len(clause)))
    matched = np.logical_or.reduceat((insult > 0) | verb, first)
    first, length = first[matched], length[matched]
    step, factor = composed((NEGATED, REPORTED, AIMED, INTENDED, THREATENED))
    _, unaimed = composed((NEGATED, REPORTED, replace(AIMED, weight=(1.0, 1.0)), INTENDED, THREATENED))
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    state, total = np.zeros(len(first), np.int64), np.zeros(len(first))
    # What a target still to come adds to the insults before it, and the weight of the last verb where it stood.
    waiting, held = np.zeros(len(first)), np.zeros(len(first))
    for k in range(length[0]):
        live = int(np.searchsorted(-length, -k))
        at, now = first[:live] + k, state[:live]
        word = kind[at]
        meant = (word != HARMED) | (now // len(THREATS) % len(INTENDED.rest) != 5)
        held[:live] = np.where(verb[at], unaimed[now] * meant, held[:live])
        aimed = np.isin(word, (TARGET, OBJECT))
        total[:live] += insult[at] * factor[now] + THREATS[now % len(THREATS), word] * held[:live] + aimed * waiting[:live]
        loose = factor[now] == unaimed[now]
        waiting[:live] = np.where(aimed, 0, waiting[:live] + loose * insult[at] * unaimed[now] * (AIMED.weight[1] - 1))
        state[:live] = step[now, word]
    np.add.at(out[:, 0], row[first], total)
    np.maximum.at(out[:, 1], row[first], total)
    np.add.at(out[:, 2], row[first], total > 0)
    return out


def _features(scores: np.ndarray) -> np.ndarray:
    return np.column_stack((np.ones(len(scores)), np.log1p(scores)))


def logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the first feature is constant."""
    w = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (p - labels) + ridge * w
        w -= np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(w)), slope)
    return w


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of about ``most`` labelled documents at most, drawn by a hash of their ids."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    share = min(1.0, most / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(drawn, "doc_id").select("text", "label")


def _stem_counts(known: np.ndarray | None = None):
    """Counts texts by stem; with ``known`` stems, lists their surroundings instead."""
    names = ["stem", "toxic", "other"] if known is None else ["stem", "place", "toxic"]

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            data, begins, ends, bounds = _words(block.column("text"))
            row = np.searchsorted(bounds, begins, "right") - 1
            toxic = (block.column("label").to_numpy() == 1)[row]
            whole = np.concatenate((np.zeros(1, np.uint64), span_hashes(data, begins, ends), np.zeros(1, np.uint64)))
            around = whole[:-2] * np.uint64(3) + whole[2:]
            for h in _stems(data, begins, ends):
                if known is None:
                    usable, place = h > 0, row.astype(np.uint64)
                else:
                    usable, place = _lookup(known, np.ones(len(known)), h) > 0, around
                pairs, at = np.unique(np.column_stack((h, place))[usable], axis=0, return_index=True)
                columns = pairs[:, 0].copy().view(np.int64), pairs[:, 1].copy().view(np.int64), toxic[usable][at]
                if known is None:
                    stems, at = np.unique(columns[0], return_inverse=True)
                    n = np.bincount(at, columns[2], len(stems)).astype(np.int64)
                    columns = stems, n, np.bincount(at, minlength=len(stems)) - n
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names)

    return per_batch


def _telling(counted: DataFrame, toxic: int, other: int) -> pa.Table:
    """Stems whose counts ``toxic`` and ``other`` set toxic documents apart, in order."""
    share = toxic / (toxic + other)
    ratio = (F.col("toxic") / toxic) / ((F.col("other") + 0.5) / other)
    evidence = 2 * F.col("toxic") * F.log(F.col("toxic") / ((F.col("toxic") + F.col("other")) * share))
    return counted.filter((F.col("toxic") > 0) & (ratio >= LEAST_RATIO) & (evidence >= LEAST_EVIDENCE)).toArrow()


def learned_stems(sample: DataFrame, toxic: int, other: int) -> tuple[np.ndarray, np.ndarray]:
    """Stems of insults and their weights, from ``toxic`` and ``other`` labelled texts.

    Copies of one toxic text would make all of its words look telling. Stems
    frequent in toxic texts are therefore judged again by the number of
    different surroundings, the words before and after, in which they occur.
    """
    sums = [F.sum("toxic").alias("toxic"), F.sum("other").alias("other")]
    counted = sample.mapInArrow(_stem_counts(), "stem long, toxic long, other long").groupBy("stem").agg(*sums)
    known = np.sort(_telling(counted, toxic, other)["stem"].to_numpy().view(np.uint64))
    places = sample.mapInArrow(_stem_counts(known), "stem long, place long, toxic boolean").distinct()
    each = [F.count_if(F.col("toxic")).alias("toxic"), F.count_if(~F.col("toxic")).alias("other")]
    found = _telling(places.groupBy("stem").agg(*each), toxic, other)
    stems, seen = found["stem"].to_numpy().view(np.uint64), found["toxic"].to_numpy()
    order = np.argsort(stems)
    return stems[order], (seen / (seen + 5))[order]


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Grammar:
    """Learn insults and the final score from documents with ``labels.toxic``.

    Tasks count stems; only those that tell toxic texts apart reach the
    driver, and three numbers for each text of the bounded sample. Without
    labels every score is a half; with labels of one kind no word is learned.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", most), "toxicity")
    sizes = {r["label"]: r["count"] for r in sample.groupBy((F.col("label") == 1).alias("label")).count().collect()}
    closed, closed_class = _closed_words()
    grammar = Grammar(np.zeros(0, np.uint64), np.zeros(0), closed, closed_class, np.zeros(4))
    if len(sizes) == 2:
        grammar.stems, grammar.stem_weights = learned_stems(sample, sizes[True], sizes[False])
    scored = sample.mapInArrow(_scores_and_labels(grammar), "total double, most double, number double, label int").toArrow()
    if scored.num_rows:
        x = _features(np.column_stack([scored[c].to_numpy() for c in ("total", "most", "number")]))
        grammar.line = logistic(x, (scored["label"].to_numpy() == 1).astype(float))
    return grammar


def _scores_and_labels(grammar: Grammar):
    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            scores = clause_scores(block.column("text"), grammar)
            yield pa.RecordBatch.from_arrays([*map(pa.array, scores.T.copy()), block.column("label")], ["total", "most", "number", "label"])

    return per_batch


def score(docs: DataFrame, grammar: Grammar, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic, and ``matched_clauses``.

    Null and empty texts match no clause and get the score of that. ``keep``
    names the columns to return, by default all; columns named like the new
    ones are replaced.
    """
    docs = docs.drop("score", "matched_clauses")
    keep = docs.columns if keep is None else list(keep)

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            scores = clause_scores(block.column("text"), grammar)
            p = 1 / (1 + np.exp(-np.clip(_features(scores) @ grammar.line, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), pa.array(p), pa.array(scores[:, 2].astype(np.int64))], [*keep, "score", "matched_clauses"])

    return docs.mapInArrow(per_batch, StructType(docs.select(*keep).schema.fields).add("score", "double").add("matched_clauses", "long"))
