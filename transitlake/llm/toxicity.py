"""Toxicity scores from clauses that match a weighted finite-state grammar.

Insults are learned from labelled texts: words, and beginnings of words that
stand for their inflections. A word by itself decides nothing. The words of a
clause pass through one transducer, composed of smaller ones: a negation denies
the insults right after it, a verb of speech turns insults and threats into
quotes, and the last one says what the clause as a whole is. Each outcome has a
learned weight, by which the weights of the clause's words are multiplied.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.quality import fit_logistic
from transitlake.llm.storage import by_slices, settled

# Classes of words, one letter each, and the end of a clause.
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = "oiktnr."
DENIED, QUOTED = "dq"

# Threatening verbs, persons spoken to or about, negations and verbs of speech in
# English, French, German and Spanish.
THREATS = "kill hurt beat stab shoot destroy tuer tuerai frapper frapperai détruire töten umbringen schlagen verletzen matar mataré golpear destruir"
TARGETS = "you your yourself they them tu toi ton vous votre du dich dir dein ihr euch tú ti usted ustedes vosotros"
NEGATIONS = "not no never neither nor don't doesn't isn't aren't won't ne pas jamais nicht kein keine nie nunca jamás"
REPORTS = "said says wrote called quoted reported dit disait écrit sagte schrieb nannte dijo escribió llamó"
CLASSES = {word: letter for words, letter in (
    (THREATS, THREAT), (TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT)) for word in words.split()}

#: Words that a negation reaches.
NEGATION_REACH = 3
#: Weight of a threatening verb, on the scale of learned weights.
THREAT_WEIGHT = 4.0
#: Lengths of the beginnings of words that may stand for inflections.
STEMS = range(4, 9)
#: Most weight that the clauses of one outcome bring a text.
MOST = 24.0

OUTCOMES = ("insult", "aimed insult", "threat", "denied", "quoted")

_TOKEN = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?|[.!?;:\n]")


@dataclass(frozen=True)
class Transducer:
    """A machine that reads letters one by one and writes one for each.

    ``arcs`` maps (state, letter) to (next state, written letter). A letter
    without an arc is copied, and the state goes where ``idle`` says, else stays.
    """
    start: object
    arcs: dict = field(default_factory=dict)
    idle: dict = field(default_factory=dict)

    def step(self, state: object, letter: str) -> tuple[object, str]:
        return self.arcs.get((state, letter), (self.idle.get(state, state), letter))


def compose(first: Transducer, then: Transducer, letters: str) -> Transducer:
    """The machine that feeds what ``first`` writes to ``then``, with every reachable pair of states."""
    start = (first.start, then.start)
    arcs, waiting = {}, [start]
    seen = {start}
    while waiting:
        a, b = state = waiting.pop()
        for letter in letters:
            next_a, between = first.step(a, letter)
            next_b, written = then.step(b, between)
            arcs[state, letter] = (next_a, next_b), written
            if (next_a, next_b) not in seen:
                seen.add((next_a, next_b))
                waiting.append((next_a, next_b))
    return Transducer(start, arcs)


def _negation() -> Transducer:
    arcs = {(n, NEGATION): (NEGATION_REACH, NEGATION) for n in range(NEGATION_REACH + 1)}
    arcs |= {(n, INSULT): (n - 1, DENIED) for n in range(1, NEGATION_REACH + 1)}
    return Transducer(0, arcs, {n: n - 1 for n in range(1, NEGATION_REACH + 1)})


def _report() -> Transducer:
    return Transducer(False, {(False, REPORT): (True, REPORT), (True, INSULT): (True, QUOTED), (True, THREAT): (True, QUOTED)})


def _verdict() -> Transducer:
    """States are the sets of telling letters met so far."""
    telling = (INSULT, THREAT, TARGET, DENIED, QUOTED)
    sets = [frozenset(x for n, x in enumerate(telling) if bits >> n & 1) for bits in range(1 << len(telling))]
    return Transducer(frozenset(), {(s, x): (s | {x}, x) for s in sets for x in telling})


GRAMMAR = compose(compose(_negation(), _report(), OTHER + INSULT + THREAT + TARGET + NEGATION + REPORT), _verdict(),
                  OTHER + INSULT + THREAT + TARGET + NEGATION + REPORT)


def clause_outcome(letters: str) -> int | None:
    """Which of ``OUTCOMES`` a clause of word classes is, if any."""
    state = GRAMMAR.start
    for letter in letters:
        state, _ = GRAMMAR.arcs[state, letter]
    met = state[1]
    if {THREAT, TARGET} <= met:
        return 2
    if INSULT in met:
        return 1 if TARGET in met else 0
    return 3 if DENIED in met else 4 if QUOTED in met else None


class Lexicon(dict):
    """Word classes by word, worked out when first asked for; ``weights`` holds those of insults.

    ``words`` decide before ``stems``: a weight of 0 clears a word whose beginning is telling.
    """

    def __init__(self, words: dict[str, float], stems: dict[str, float]):
        super().__init__()
        self.words, self.stems, self.weights = words, stems, {}

    def __reduce__(self):
        return Lexicon, (self.words, self.stems)

    def __missing__(self, token: str) -> str:
        if len(self) > 200_000:
            self.clear()
            self.weights.clear()
        weight = self.words[token] if token in self.words else max(
            (self.stems.get(token[:n], 0.0) for n in STEMS if n <= len(token)), default=0.0)
        letter = CLASSES.get(token) or (INSULT if weight else END if token in ".!?;:\n" else OTHER)
        if letter in (INSULT, THREAT):
            self.weights[token] = weight or THREAT_WEIGHT
        self[token] = letter
        return letter

    def clauses(self, text: str) -> list[float]:
        """The weight of a text's clauses by outcome."""
        tokens = _TOKEN.findall(text.lower())
        letters = "".join([self[t] for t in tokens])
        found = [0.0] * len(OUTCOMES)
        if INSULT in letters or THREAT in letters:
            at = 0
            for clause in letters.split(END):
                if (INSULT in clause or THREAT in clause) and (outcome := clause_outcome(clause)) is not None:
                    found[outcome] += sum(self._weight(tokens[at + n]) for n, x in enumerate(clause) if x in (INSULT, THREAT))
                at += len(clause) + 1
        return [min(f, MOST) for f in found]

    def _weight(self, token: str) -> float:
        self[token]  # may have been let go since
        return self.weights[token]


def clause_weights(text: Column, lexicon: Lexicon) -> Column:
    """``Lexicon.clauses`` of a text column; a null counts as empty."""
    sliced = by_slices(lambda texts: pa.array([lexicon.clauses(t or "") for t in texts.to_pylist()], pa.list_(pa.float64())))

    def run(texts: pa.Array) -> pa.Array:
        return sliced(texts)

    return F.arrow_udf(run, "array<double>")(text.cast("string"))


@dataclass(frozen=True)
class ToxicityModel:
    """Insults with their weights, and the scale, spread and weights of the outcomes of clauses."""
    lexicon: Lexicon
    outcomes: np.ndarray


#: Without labels of both kinds: no learned insults, and a threat scores 0.5.
UNTAUGHT = ToxicityModel(Lexicon({}, {}), np.concatenate([np.zeros(5), np.ones(5), [1, 1, 1, 0.2, 0.2], [-4]]))


def _contexts(labelled: DataFrame) -> DataFrame:
    """The distinct contexts of every word: the word, a hash of its neighbours, ``toxic`` and ``fold``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                text, toxic, fold = (batch[c][n].as_py() for c in ("text", "toxic", "fold"))
                tokens = ["", *_TOKEN.findall((text or "").lower()), ""]
                found = sorted({(w, f"{a} {b}") for a, w, b in zip(tokens, tokens[1:], tokens[2:]) if w[0].isalpha()})
                yield pa.record_batch([pa.array([w for w, _ in found], pa.string()), pa.array([c for _, c in found], pa.string()),
                                       pa.array([toxic] * len(found), pa.int32()), pa.array([fold] * len(found), pa.int32())],
                                      names=["word", "context", "toxic", "fold"])

    words = labelled.mapInArrow(read, "word string, context string, toxic int, fold int")
    return words.select("word", F.xxhash64("context").alias("context"), "toxic", "fold").groupBy(
        "word", "context", "toxic").agg(*[F.max(F.col("fold") == n).cast("int").alias(f"in_{n}") for n in (0, 1)])


def _telling(counts: DataFrame, term: Column, folds: list[int]) -> dict[str, float]:
    """Terms that occur in toxic texts in so many more contexts than by chance that none of all should by chance alone."""
    seen = sum((F.col(f"in_{n}") for n in folds[1:]), F.col(f"in_{folds[0]}"))
    terms = counts.select(term.alias("term"), "toxic", F.least(seen, F.col("n")).alias("n")).groupBy("term").agg(
        F.coalesce(F.sum(F.when(F.col("toxic") == 1, F.col("n"))), F.lit(0)).alias("t"), F.sum("n").alias("n")).where("n > 0")
    total = terms.agg(F.sum("t"), F.sum("n"), F.count("*")).first()
    if not total[0] or total[0] == total[1]:
        return {}
    rate = total[0] / total[1]
    share = F.col("t") / F.col("n")
    clean = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    chance = F.col("n") * (share * F.log(share / rate) + clean)  # minus the log of the chance, by Chernoff's bound
    odds = F.log((F.col("t") + 0.5) / (F.col("n") - F.col("t") + 0.5)) - math.log(rate / (1 - rate))
    found = terms.where((share > 3 * rate) & (chance > math.log(100 * total[2]))).select("term", F.least(odds, F.lit(8.0)))
    return dict(map(tuple, found.where(odds > 2).collect()))


def fit_toxicity(documents: DataFrame, labels: DataFrame, fit_rows: int = 40_000) -> ToxicityModel:
    """Learn insults and the weights of clauses from the labelled ones of some documents.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1; others and null count for nothing). About ``fit_rows``
    labels at most are used, chosen by a hash of the id, and repeated ids count
    once, so that the chosen labels are small enough to be sent to the texts. A
    word counts once per pair of neighbours, so that copies of a text don't make
    all its words telling. The outcomes are weighed on each half of the texts
    with the insults that the other half teaches.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows = known.count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.where(place < fit_rows / max(rows, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = settled(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn(
        "fold", F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(2)).cast("int")), "toxicity-sample")
    words = settled(_contexts(sample).groupBy("word", "toxic").agg(
        F.sum("in_0").alias("in_0"), F.sum("in_1").alias("in_1"), F.count("*").alias("n")), "word-contexts")
    stems = words.select("*", F.explode(F.array(*map(F.lit, STEMS))).alias("size")).where(F.char_length("word") >= F.col("size"))

    def lexicon(folds: list[int]) -> Lexicon:
        beginning = F.expr("left(word, size)")
        telling, begun = _telling(words, F.col("word"), folds), _telling(stems, beginning, folds)
        harmless = stems.where((F.col("toxic") == 0) & (F.col("n") > 1) & beginning.isin(list(begun))).select("word").distinct()
        return Lexicon({r["word"]: 0.0 for r in harmless.collect()} | telling, begun)

    halves = [sample.where(F.col("fold") == n).select("doc_id", "toxic", clause_weights(F.col("text"), lexicon([1 - n])).alias("x"))
              for n in (0, 1)]
    seen = halves[0].union(halves[1]).orderBy("doc_id").toPandas()
    if seen["toxic"].nunique() < 2:
        return UNTAUGHT
    x = np.array(seen["x"].tolist(), float)
    return ToxicityModel(lexicon([0, 1]), fit_logistic(x, seen["toxic"].to_numpy(float)))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The chance from 0 to 1 that a text is toxic; a null text counts as empty."""
    weights = clause_weights(text, model.lexicon)
    mean, spread, factors = (np.asarray(model.outcomes)[s] for s in (slice(5), slice(5, 10), slice(10, None)))
    scaled = F.zip_with(weights, F.array(*[F.struct(F.lit(float(m)).alias("m"), F.lit(float(s)).alias("s"), F.lit(float(f)).alias("f"))
                                           for m, s, f in zip(mean, spread, factors)]),
                        lambda w, k: F.greatest(F.least((w - k["m"]) / k["s"], F.lit(8.0)), F.lit(-8.0)) * k["f"])
    return 1 / (1 + F.exp(-F.aggregate(scaled, F.lit(float(factors[-1])), lambda a, b: a + b)))
