"""Language identification by words first, then by ever shorter pieces of them.

A known word scores its log frequency in every language. An unseen word backs
off to its character n-grams: the longest order of which any n-gram is known
decides, so that rare and new words still speak for their language.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.storage import by_slices, held, slices

WORD = regex.compile(r"\p{L}+")
#: Longest n-gram of a word between blanks.
ORDER = 4
MEMO_CHUNKS = 250_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        chunks: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            chunks[lang].update(text.lower().split())
        # Words never cross white space, so each distinct chunk is searched once.
        counts: dict[str, Counter] = defaultdict(Counter)
        for lang, times in chunks.items():
            for chunk, n in times.items():
                for word in (chunk,) if chunk.isalpha() and chunk.isascii() else WORD.findall(chunk):
                    counts[lang][word] += n
        rows = [(lang, word, n) for lang, c in counts.items() for word, n in c.items() if len(word) <= 64]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(
            list(zip(*rows)) or [[], [], []], [pa.string(), pa.string(), pa.int64()])], names=["lang", "word", "n"])


class LanguageModel:
    """Log frequencies per language of words and n-grams."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        column = {lang: i for i, lang in enumerate(self.languages)}
        words = np.zeros((len({w for _, w, _ in counts}), len(column)))
        self.words: dict[str, int] = {}
        grams: dict[str, np.ndarray] = {}
        for lang, word, n in counts:
            words[self.words.setdefault(word, len(self.words)), column[lang]] += n
        for word, row in self.words.items():
            for gram in {g for order in self.grams(word) for g in order}:
                if gram in grams:
                    grams[gram] += words[row]
                else:
                    grams[gram] = words[row].copy()
        kept = [g for g, n in grams.items() if n.sum() > 2]
        total = words.sum(0) + 1
        self.grams_at = {g: len(words) + i for i, g in enumerate(kept)}
        table = np.concatenate([words, np.array([grams[g] for g in kept]).reshape(len(kept), len(column))])
        #: A row for every word, then one for every n-gram.
        self.scores = np.log((table + 0.1) / total)

    @staticmethod
    def grams(word: str) -> Iterator[list[str]]:
        """The word's n-grams, longest order first."""
        padded = f" {word} "
        for n in range(ORDER, 0, -1):
            yield [padded[i:i + n] for i in range(n == 1, len(padded) - n + 1 - (n == 1))]

    def evidence(self, word: str) -> list[int]:
        """Rows of ``scores`` whose mean is the word's score; none if nothing of it is known."""
        if (row := self.words.get(word)) is not None:
            return [row]
        for order in self.grams(word):
            if rows := [row for row in map(self.grams_at.get, order) if row is not None]:
                return rows
        return []


class TextScorer:
    """Sums word scores over whole texts through a bounded memo of their chunks."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known: dict[bytes, int] = {}
        #: Per chunk the sum of its words' scores, and their number.
        self.sums = np.zeros((1024, len(model.languages) + 1))

    def learn(self, chunks: list[bytes]) -> None:
        """Score chunks that are not in the memo yet."""
        rows, shares, owners, first = [], [], [], len(self.known)
        at = first
        while at + len(chunks) > len(self.sums):
            self.sums = np.concatenate([self.sums, np.zeros_like(self.sums)])
        self.sums[at:at + len(chunks)] = 0
        for chunk in chunks:
            words = WORD.findall(chunk.decode().lower())
            self.sums[at, -1] = len(words)
            for word in words:
                found = self.model.evidence(word)
                rows += found
                shares += [1 / len(found)] * len(found) if found else []
                owners += [at - first] * len(found)
            self.known[chunk] = at
            at += 1
        if rows:
            for column, scores in enumerate(self.model.scores[rows].T):
                self.sums[first:at, column] = np.bincount(owners, scores * shares, minlength=len(chunks))

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood; ``und`` without letters."""
        total = np.zeros(self.sums.shape[1])
        chunks = (text or b"").split()
        for at in range(0, len(chunks), 65536):
            part = chunks[at:at + 65536]
            if len(self.known) + len(part) > MEMO_CHUNKS:
                self.known = {}
            found = list(map(self.known.get, part))
            if None in found:
                self.learn(list({c for c, row in zip(part, found) if row is None}))
                found = list(map(self.known.get, part))
            total += self.sums[found].sum(0)
        if not total[-1] or not self.model.languages:
            return "und", 0.0
        odds = np.exp(total[:-1] - total[:-1].max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def fit_languages(labelled: DataFrame, documents: int = 3000, words: int = 10_000) -> LanguageModel:
    """Learn from about ``documents`` texts at most and ``words`` frequent words of each language.

    ``labelled`` needs ``doc_id``, ``text`` and ``lang``; rows with a null text
    or language are left out. The texts are chosen by a hash of their ids, at a
    rate that follows from the number of texts of each language.
    """
    known = labelled.where("text is not null and lang is not null")
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel([])
    share = F.create_map(*[F.lit(v) for lang, count in sizes for v in (lang, documents / count)])[F.col("lang")]
    texts = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < share).select("lang", "text")
    counts = texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= words)
    return LanguageModel([(r["lang"], r["word"], r["n"]) for r in top.orderBy("lang", "place").collect()])


def predicted_language(text: Column, model: LanguageModel, documents: DataFrame) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for every whole text.

    ``und`` with score 0 stands for a null text, one without a letter, and any
    text if the model has seen no language. Ties go to the first language by
    name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    key = ("language", uuid.uuid4().hex)

    def predict(texts: pa.Array) -> pa.Array:
        scorer = held(key, lambda: TextScorer(shared.value))
        found = [scorer.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], names=["lang", "score"])

    sliced = by_slices(predict)

    def run(texts: pa.Array) -> pa.Array:
        return sliced(texts)

    # Not to be run again for every use of its result.
    return F.arrow_udf(run, "lang string, score double").asNondeterministic()(text.cast("binary"))
