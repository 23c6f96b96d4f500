"""Byte-pair encoding and decoding by a compiled token automaton.

The automaton's arcs carry tokens and its paths are exactly the tokenizations
that the merge list produces. It starts as one state with a loop for every
single symbol. Each merge ``(left, right) -> token`` then adds one gadget, in
order of priority: the state behind ``left`` loses its ``right`` arc, since the
two would have merged, and every state with that path gains a ``token`` arc,
which leads to a copy of the state behind ``right``.

All arcs of a token lead to the same state, so a state is named by the token
just read. Tokens are numbered so that whatever inherits a lost arc lies next
to it: a state's table is a short sorted list of ranges of tokens that cannot
follow.
"""

from __future__ import annotations

import json
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.chunks import TextEncoder
from transitlake.llm.storage import by_slices, held, slices


class TokenAutomaton:
    """Tables compiled from a vocabulary and its merges; ``end`` marks a word's last symbol."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str):
        self.end = end
        size = max(vocab.values()) + 1
        parts = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        children: list[list[int]] = [[] for _ in range(size)]
        births: list[list[int]] = [[] for _ in range(size)]
        made = set()
        for step, (left, _, token) in enumerate(parts):
            if token in made:
                raise ValueError("two merges make the same token")
            made.add(token)
            children[left].append(token)
            births[left].append(step)
        self.place, reach = self._number(size, children, made)
        self._compile(size, parts, children, births, reach, {vocab[t] for t in vocab if t.endswith(end)})
        alive = {t: i for t, i in vocab.items() if i not in self.dead}
        self.last = {t[:-len(end)]: i for t, i in alive.items() if t.endswith(end)}
        self.longest_last = max(map(len, self.last))
        self._spell({t: i for t, i in alive.items() if not t.endswith(end)}, size)

    def _spell(self, inner: dict[str, int], size: int) -> None:
        """For every beginning of a token, the longest token within it, and for every token its length and the next shorter one."""
        self.longest: dict[str, int] = {}
        for begin in sorted({t[:n] for t in inner for n in range(1, len(t) + 1)}, key=len):
            self.longest[begin] = inner.get(begin, self.longest.get(begin[:-1], -1))
        self.length, self.shorter = array("i", [0]) * size, array("i", [-1]) * size
        for text, token in inner.items():
            self.length[token], self.shorter[token] = len(text), self.longest.get(text[:-1], -1)

    @staticmethod
    def _number(size: int, children: list[list[int]], made: set[int]) -> tuple[list[int], list[int]]:
        """Preorder places along left parts, latest merges first, and where each subtree ends."""
        place, reach, at = [0] * size, [0] * size, 0
        stack = [(root, False) for root in range(size) if root not in made]
        while stack:
            token, done = stack.pop()
            if done:
                reach[token] = at
                continue
            place[token] = at
            at += 1
            stack.append((token, True))
            stack.extend((child, False) for child in children[token])
        return place, reach

    def _compile(self, size, parts, children, births, reach, final) -> None:
        """Apply the merge gadgets in order, then store every state's ranges side by side."""
        lost: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        self.dead = set()
        for step, (left, right, token) in enumerate(parts):
            at = self.place[right]
            if {left, right} & self.dead or any(a <= at < b for a, b in lost[left]):
                self.dead.add(token)
                continue
            if token not in final:
                lost[token] = lost[right].copy()
            later = bisect_left(births[right], step)
            until = reach[children[right][later]] if later < len(births[right]) else at + 1
            lost[left].append((at, until))
        self.row, self.starts, self.ends = array("l", [0]), array("i"), array("i")
        for ranges in lost:
            until = -1
            for a, b in sorted(ranges):
                if a > until:
                    self.starts.append(a)
                    self.ends.append(b)
                elif b > until:
                    self.ends[-1] = b
                until = max(until, b)
            self.row.append(len(self.starts))

    def encode(self, word: str) -> list[int]:
        """Tokens on the only path that spells a non-empty word of known symbols.

        The search takes the longest arc first and turns back where none is
        left. A place in the word is reached in one state only, whatever the way,
        so no place is tried twice.
        """
        last, longest, place, row, starts, ends = self.last.get, self.longest.get, self.place, self.row, self.starts, self.ends
        size, begin, tried = len(word), 0, bytearray(len(word))
        tokens: list[int] = []
        # The ranges of tokens that cannot follow in the present state; the first state has none.
        low = high = 0
        while True:
            token = last(word[begin:]) if size - begin <= self.longest_last else None
            if token is not None:
                at = place[token]
                found = bisect_right(starts, at, low, high) - 1
                if found < low or at >= ends[found]:
                    tokens.append(token)
                    return tokens
            token = -1
            for until in range(begin + 1, size):
                known = longest(word[begin:until])
                if known is None:
                    break
                token = known
            while True:
                if token >= 0:
                    until = begin + self.length[token]
                    at = place[token]
                    found = bisect_right(starts, at, low, high) - 1
                    if not tried[until] and (found < low or at >= ends[found]):
                        break
                elif tokens:
                    token = tokens.pop()
                    begin -= self.length[token]
                    low, high = (row[tokens[-1]], row[tokens[-1] + 1]) if tokens else (0, 0)
                else:
                    raise ValueError(f"no path spells {word[:80]!r}")
                token = self.shorter[token]
            tried[until] = 1
            tokens.append(token)
            begin = until
            low, high = row[token], row[token + 1]


def compiled(spec: str) -> TokenAutomaton:
    """The automaton of a tokenizer file's content."""
    model = json.loads(spec)["model"]
    return TokenAutomaton(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"])


def arc_labels(spec: str) -> dict[int, str]:
    """What every id spells, special tokens included."""
    parsed = json.loads(spec)
    return {i: t for t, i in parsed["model"]["vocab"].items()} | {
        t["id"]: t["content"] for t in parsed["added_tokens"]}


def label_table(spec: str) -> pa.Array:
    """What every id spells, at its place."""
    labels = arc_labels(spec)
    return pa.array([labels.get(i) for i in range(max(labels) + 1)], pa.string())


def spelled(ids: pa.Array, labels: pa.Array) -> pa.Array:
    """The texts of binary ids: their labels, joined by blanks; null for null ids."""
    sizes = pc.fill_null(pc.binary_length(ids), 0).to_numpy(zero_copy_only=False) // 4
    tokens = np.frombuffer(b"".join(filter(None, ids.to_pylist())), "<u4")
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    texts = pc.binary_join(pa.ListArray.from_arrays(ends, labels.take(pa.array(tokens))), " ")
    return pc.if_else(ids.is_valid(), texts, None)


class WordCodec:
    """Encodes texts with an automaton and spells ids back by their arc labels."""

    def __init__(self, spec: str):
        self.encoder = TextEncoder(spec, compiled(spec).encode)
        self.labels = label_table(spec)

    def decode(self, ids: bytes) -> str:
        return spelled(pa.array([ids], pa.binary()), self.labels)[0].as_py()


def encode_texts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Ids of every whole text: columns ``doc_id`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Reads ``doc_id`` and
    ``text`` only; a null or blank text has no ids, repeated rows are encoded
    each, an empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    # Compiled once here; its tables are bounded by the vocabulary.
    shared = documents.sparkSession.sparkContext.broadcast((spec, compiled(spec)))
    key = ("encoder", hash(spec))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(key, lambda: TextEncoder(shared.value[0], shared.value[1].encode))
        for batch in slices(batches):
            ids = pa.array(map(encoder.ids, batch[1].to_pylist()), pa.binary())
            yield pa.record_batch([batch[0], ids], names=["doc_id", "ids"])

    rows = documents.select("doc_id", F.col("text").cast("binary"))
    return rows.mapInArrow(encode, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids binary")


def decoded(ids: Column, tokenizer_file: str, documents: DataFrame) -> Column:
    """The text that ids spell: their labels, joined by blanks; null for null ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        labels = documents.sparkSession.sparkContext.broadcast(label_table(file.read()))

    sliced = by_slices(lambda values: spelled(values, labels.value))

    def run(values: pa.Array) -> pa.Array:
        return sliced(values)

    return F.arrow_udf(run, "string")(ids)
