"""Personal data found by exact patterns and by a character tagger.

The patterns find addresses, numbers and cards in their usual form. The tagger
is a small bidirectional LSTM over character classes with CRF transitions,
trained in numpy on labelled spans. It finds what the patterns miss, such as
numbers that run together or are grouped in another way. Long stretches are
read in overlapping windows; where windows overlap, their scores are averaged,
and one best path through the whole stretch decides. A span of the tagger
counts only if it passes the same checks (Luhn, number ranges) as the patterns'.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.storage import by_slices, release, settled, slices

KINDS = ["email", "ip", "card", "phone"]
#: Window and step of the tagger, and the room kept around digits and at signs.
WINDOW, STEP, ROOM = 64, 32, 12
HIDDEN = 16

_domain = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_local = re.compile(r"[A-Za-z0-9._%+-]")
# A number tried from its middle fails or matches as it does from its start, hence the look-behind.
_ip = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_card = re.compile(r"[0-9](?:[ -]?[0-9])++")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_signs = re.compile(r"[0-9@]")

Span = tuple[int, int, int]


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def valid(kind: int, text: str) -> bool:
    """Whether a span's text can be what its kind says."""
    digits = _digits(text)
    if kind == 0:
        return text.count("@") == 1 and bool(_domain.search(text)) and text[0] != "@"
    if kind == 1:
        parts = text.split(".")
        return len(parts) == 4 and all(
            p.isascii() and p.isdigit() and int(p.lstrip("0")[:4] or 0) <= 255 for p in parts)
    if kind == 2:
        doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
        return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return 9 <= len(digits) <= 15


def shaped_spans(text: str) -> list[Span]:
    """Pattern matches (kind, start, end) before any check, each kind leftmost and without overlap."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > last and _local.match(text, begin - 1):
            begin -= 1
        if begin < at and (match := _domain.match(text, at)):
            last = match.end()
            found.append((0, begin, last))
        at = text.find("@", max(at + 1, last))
    for kind, pattern in ((1, _ip), (2, _card), (3, _phone)):
        found += [(kind, *m.span()) for m in pattern.finditer(text)]
    return found


def base_spans(text: str) -> list[Span]:
    """Pattern matches that pass their kind's check."""
    if not _signs.search(text):
        return []
    return [s for s in shaped_spans(text) if valid(s[0], text[s[1]:s[2]])]


def _class_table() -> np.ndarray:
    """A small class for every ASCII character; others are letters."""
    table = np.full(128, 11)
    for n, members in enumerate(["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                 "@", ".", "+", "-", "()", " ", "\n\r\t\v\f", "_%"]):
        table[[ord(c) for c in members]] = n
    return table


CLASSES = _class_table()
PAD = 12


def classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(points < 128, CLASSES[np.minimum(points, 127)], 1)


class Tagger:
    """Bidirectional LSTM with CRF transitions; tags are 0 (outside), then begin and inside of each kind."""

    tags = 2 * len(KINDS) + 1

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        h = HIDDEN
        self.p = {
            "x": rng.normal(0, 0.3, (2, PAD + 1, 4 * h)), "h": rng.normal(0, 0.25, (2, h, 4 * h)),
            "o": rng.normal(0, 0.2, (2 * h, self.tags)), "c": np.zeros(self.tags),
            "t": np.zeros((self.tags, self.tags)),
        }
        self.p["x"][:, :, h:2 * h] += 1.0  # remember at first
        #: Inside tags follow only their own kind.
        self.allowed = np.zeros((self.tags, self.tags))
        for tag in range(2, self.tags, 2):
            self.allowed[[t for t in range(self.tags) if t not in (tag - 1, tag)], tag] = -1e4

    def run(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Tag scores (windows, characters, tags); both directions advance together."""
        n, size = x.shape
        h, c = np.zeros((2, n, HIDDEN)), np.zeros((2, n, HIDDEN))
        out = np.empty((n, size, 2 * HIDDEN))
        both = np.stack([x, x[:, ::-1]])
        for t in range(size):
            z = np.stack([self.p["x"][d][both[d, :, t]] for d in (0, 1)]) + h @ self.p["h"]
            gates = 1 / (1 + np.exp(-z[..., :3 * HIDDEN]))
            i, f, o = np.split(gates, 3, axis=-1)
            g = np.tanh(z[..., 3 * HIDDEN:])
            before, previous = c, h
            c = f * c + i * g
            s = np.tanh(c)
            h = o * s
            out[:, t, :HIDDEN], out[:, size - 1 - t, HIDDEN:] = h
            if keep is not None:
                keep.append((i, f, o, g, s, before, previous, both[:, :, t]))
        if keep is not None:
            keep.append(out)
        return out @ self.p["o"] + self.p["c"]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log likelihood of the tag paths ``y``."""
        keep: list = []
        scores = self.run(x, keep)
        out = keep.pop()
        n, size, _ = scores.shape
        step = self.p["t"] + self.allowed
        ahead = np.empty_like(scores)
        back = np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]

        def total(v: np.ndarray, axis: int) -> np.ndarray:
            top = v.max(axis, keepdims=True)
            return np.squeeze(top, axis) + np.log(np.exp(v - top).sum(axis))

        for t in range(1, size):
            ahead[:, t] = total(ahead[:, t - 1, :, None] + step, 1) + scores[:, t]
            u = size - 1 - t
            back[:, u] = total(step + (scores[:, u + 1] + back[:, u + 1])[:, None, :], 2)
        norm = total(ahead[:, -1], 1)[:, None, None]
        d_scores = np.exp(ahead + back - norm)
        moves = np.exp(ahead[:, :-1, :, None] + step + (scores + back)[:, 1:, None, :] - norm[..., None])
        d_step = moves.sum((0, 1))
        np.add.at(d_step, (y[:, :-1], y[:, 1:]), -1)
        d_scores[np.arange(n)[:, None], np.arange(size), y] -= 1
        d_scores /= n
        grads = {"t": d_step / n, "c": d_scores.sum((0, 1)), "x": np.zeros_like(self.p["x"]),
                 "h": np.zeros_like(self.p["h"]), "o": np.einsum("nto,ntk->ok", out, d_scores)}
        d_out = d_scores @ self.p["o"].T
        d_h, d_c = np.zeros((2, n, HIDDEN)), np.zeros((2, n, HIDDEN))
        for t in range(size - 1, -1, -1):
            i, f, o, g, s, before, previous, now = keep[t]
            d_h = d_h + np.stack([d_out[:, t, :HIDDEN], d_out[:, size - 1 - t, HIDDEN:]])
            d_c = d_c + d_h * o * (1 - s * s)
            d_z = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * s * o * (1 - o),
                                  d_c * i * (1 - g * g)], axis=-1)
            grads["h"] += previous.transpose(0, 2, 1) @ d_z
            for d in (0, 1):
                one = np.zeros((PAD + 1, n))
                one[now[d], np.arange(n)] = 1
                grads["x"][d] += one @ d_z[d]
            d_h, d_c = d_z @ self.p["h"].transpose(0, 2, 1), d_c * f
        return grads

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 120, batch: int = 96, rate: float = 0.03) -> Tagger:
        rng = np.random.default_rng(11)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        power = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), min(batch, len(x)))
            for k, g in self.gradients(x[rows], y[rows]).items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                power[k] = 0.98 * power[k] + 0.02 * g * g
                scale = rate * min(1.0, 2 * (1 - step / (steps + 1)))
                self.p[k] -= scale * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(power[k] / (1 - 0.98 ** step)) + 1e-6)
        return self

    def path(self, scores: np.ndarray) -> list[int]:
        """The best tag path through one stretch of scores."""
        step = self.p["t"] + self.allowed
        best, backs = scores[0], []
        for now in scores[1:]:
            options = best[:, None] + step
            backs.append(options.argmax(0))
            best = options.max(0) + now
        tags = [int(best.argmax())]
        for back in reversed(backs):
            tags.append(int(back[tags[-1]]))
        return tags[::-1]


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of a text around digits and at signs, without which there is no personal data of these kinds."""
    found: list[list[int]] = []
    for match in re.finditer(r"[0-9@]+", text):
        begin, end = max(0, match.start() - ROOM), min(len(text), match.end() + ROOM)
        if found and begin <= found[-1][1]:
            found[-1][1] = end
        else:
            found.append([begin, end])
    return [tuple(f) for f in found]


def windows(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over a stretch's classes, padded at the end, and their starts."""
    starts = np.arange(0, max(len(x) - WINDOW + STEP, 1), STEP)
    padded = np.full(starts[-1] + WINDOW, PAD)
    padded[:len(x)] = x
    return padded[starts[:, None] + np.arange(WINDOW)], starts


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's valid spans in every text, from one path per stretch."""
    places = [(n, begin, end) for n, text in enumerate(texts) for begin, end in stretches(text)]
    result: list[list[Span]] = [[] for _ in texts]
    for part in range(0, len(places), 1024):
        some = places[part:part + 1024]
        cut = [windows(classes(texts[n][a:b])) for n, a, b in some]
        scores = np.concatenate([tagger.run(rows) for rows in _portions([c[0] for c in cut])])
        at = 0
        for (n, begin, end), (_, starts) in zip(some, cut):
            total, times = np.zeros((starts[-1] + WINDOW, tagger.tags)), np.zeros((starts[-1] + WINDOW, 1))
            for start in starts:
                total[start:start + WINDOW] += scores[at]
                times[start:start + WINDOW] += 1
                at += 1
            tags = np.array(tagger.path((total / times)[:end - begin]) + [0])
            for start in np.flatnonzero(tags % 2 == 1):
                stop = start + 1
                while tags[stop] == tags[start] + 1:
                    stop += 1
                kind, a, b = int(tags[start] - 1) // 2, begin + int(start), begin + int(stop)
                if not (texts[n][a - 1:a] + texts[n][b:b + 1]).isalnum():
                    result[n] += valid_parts(kind, texts[n], a, b)
                    if kind == 2:  # the numbers beside a card belong to the same list
                        for run in _card.finditer(texts[n], max(begin, a - WINDOW), min(end, b + WINDOW)):
                            if run.start() < b and run.end() > a:
                                result[n] += [p for p in valid_parts(2, texts[n], *run.span())
                                              if apart(p, result[n][-WINDOW:]) and not _cut(texts[n], p)]
    return result


def _cut(text: str, span: Span) -> bool:
    """Whether a digit right before or after a span shows that it is part of a longer number."""
    return text[span[1] - 1:span[1]].isdigit() or text[span[2]:span[2] + 1].isdigit()


def apart(span: Span, others: list[Span]) -> bool:
    """Whether a span overlaps none of the others."""
    return all(span[2] <= s[1] or span[1] >= s[2] for s in others)


def valid_parts(kind: int, text: str, begin: int, end: int) -> list[Span]:
    """A tagged span if it passes its check, else the parts between its blanks and hyphens that do.

    Numbers that stand side by side may be tagged as one. Parts are taken from
    the left, each as long as possible.
    """
    if valid(kind, text[begin:end]):
        return [(kind, begin, end)]
    groups = [(begin + m.start(), begin + m.end()) for m in re.finditer("[^ -]+", text[begin:end])]
    found, at = [], begin
    for n, (a, _) in enumerate(groups):
        if a >= at and kind == 2:
            for _, b in reversed(groups[n:n + 19]):
                if valid(kind, text[a:b]):
                    found.append((kind, a, b))
                    at = b
                    break
    return found


def _portions(rows: list[np.ndarray], size: int = 2048) -> Iterator[np.ndarray]:
    together = np.concatenate(rows)
    for at in range(0, len(together), size):
        yield together[at:at + size]


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans of every text, and the tagger's that overlap none of them; both sorted."""
    base = [sorted(base_spans(t)) for t in texts]
    more = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
    return [(b, sorted(s for s in m if apart(s, b))) for b, m in zip(base, more)]


def regrouped(text: str, spans: list[Span], rng: random.Random) -> tuple[str, list[Span]]:
    """A copy with its cards and phones written in another way, and the spans there."""
    parts, moved, at, shift = [], [], 0, 0
    for kind, a, b in sorted(spans, key=lambda s: s[1]):
        if a < at:
            continue
        written = text[a:b]
        if kind == 2:
            digits = re.sub("[^0-9]", "", written)
            written = rng.choice([" ", "-", ".", "/"]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
        elif kind == 3:
            written = written[written.find("("):] if "(" in written else written[1:]
            written = "00" + re.sub("[^0-9]", "", text[a:b]) if rng.random() < 0.3 else written
        parts += [text[at:a], written]
        moved.append((kind, a + shift, a + shift + len(written)))
        shift += len(written) - (b - a)
        at = b
    return "".join([*parts, text[at:]]), moved


def side_by_side(text: str, spans: list[Span], rng: random.Random) -> tuple[str, list[Span]]:
    """A copy in which another card follows each card after one blank or hyphen, and the spans there.

    The pattern takes such a pair for one number that is too long.
    """
    parts, moved, at, shift = [], [], 0, 0
    for kind, a, b in sorted(spans, key=lambda s: s[1]):
        if a < at:
            continue
        moved.append((kind, a + shift, b + shift))
        parts.append(text[at:b])
        at = b
        if kind == 2:
            other = "".join(str(rng.randrange(10)) if c.isdigit() else c for c in text[a:b])
            parts.append(rng.choice(" -") + other)
            shift += len(other) + 1
            moved.append((kind, b + shift - len(other), b + shift))
    return "".join([*parts, text[at:]]), moved


def _examples(most: int):
    """Stretches of texts with the patterns' spans as labels: of each kind, and of those without, ``most`` a task.

    The smallest hashes of distinct stretches are chosen, so neither order nor repetition of the texts matters.
    """
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        chosen: list[dict[str, tuple[int, list[int]]]] = [{} for _ in range(len(KINDS) + 1)]

        def smallest(kind: int) -> None:
            order = sorted(chosen[kind].items(), key=lambda e: (e[1][0], e[0]))
            chosen[kind] = dict(order[:most])

        for batch in slices(batches):
            for text in batch[0].to_pylist():
                spans = shaped_spans(text)
                for a, b in stretches(text):
                    if b - a > WINDOW:
                        continue
                    mine = [s for s in spans if a <= s[1] and s[2] <= b and (
                        s[0] < 2 or valid(3, text[s[1]:s[2]]) or 13 <= len(_digits(text[s[1]:s[2]])) <= 19)]
                    part = text[a:b]
                    entry = zlib.crc32(part.encode()), [n - a * (i > 0) for s in mine for i, n in enumerate(s)]
                    for kind in {s[0] for s in mine} or {len(KINDS)}:
                        chosen[kind][part] = entry
                        if len(chosen[kind]) >= 4 * most:
                            smallest(kind)
        for kind in range(len(chosen)):
            smallest(kind)
            texts, entries = list(chosen[kind]), list(chosen[kind].values())
            yield pa.record_batch([
                pa.array([kind] * len(texts), pa.int32()), pa.array([e[0] for e in entries], pa.int64()),
                pa.array(texts, pa.string()), pa.array([e[1] for e in entries], pa.list_(pa.int32()))],
                names=["kind", "place", "text", "spans"])
    return examples


def fit_tagger(documents: DataFrame, examples: int = 500) -> Tagger | None:
    """Train a tagger on stretches around digits and at signs from the whole table.

    The patterns label the stretches. Up to ``examples`` distinct ones of each
    kind, and as many without personal data, are chosen by a hash. Each also
    serves in rewritten forms (other separators, no leading plus, two cards side
    by side), so that the tagger learns numbers that the patterns do not know.
    Stretches of over ``WINDOW`` characters are left out. None without a
    labelled span.
    """
    some = documents.select(F.col("text").cast("string")).where(F.col("text").rlike("[0-9@]"))
    found = settled(some.mapInArrow(_examples(examples), "kind int, place long, text string, spans array<int>"), "stretches")
    found = found.groupBy("kind", "place", "text").agg(F.min("spans").alias("spans"))
    rows = {r["text"]: r["spans"] for kind in range(len(KINDS) + 1) for r in found.where(F.col("kind") == kind).orderBy(
        "place", "text").limit(examples).collect()}.items()
    rng, x, y = random.Random(3), [], []
    for text, flat in rows:
        spans = [tuple(flat[i:i + 3]) for i in range(0, len(flat), 3)]
        forms = [(text, spans), regrouped(text, spans, rng)]
        if any(kind == 2 and not {" ", "-"} & set(text[a:b]) for kind, a, b in spans):
            forms.append(side_by_side(text, spans, rng))
        for text_now, spans_now in forms:
            if len(text_now) > WINDOW:
                continue
            tags, row = np.zeros(WINDOW, int), np.full(WINDOW, PAD)
            row[:len(text_now)] = classes(text_now)
            for kind, a, b in sorted(spans_now):
                tags[a:b] = 2 * kind + 2
                tags[a] = 2 * kind + 1
                if b < WINDOW and tags[b] and tags[b] % 2 == 0:
                    tags[b:][np.cumprod(tags[b:] == tags[b]).astype(bool)] = 0
            x.append(row)
            y.append(tags)
    if not any(t.any() for t in y):
        return None
    return Tagger().fit(np.array(x), np.array(y))


SPANS = "array<struct<kind:string,start:int,end:int>>"


def personal_spans(text: Column, tagger: Tagger | None, documents: DataFrame) -> Column:
    """Struct of ``base`` (pattern spans) and ``more`` (the tagger's), in code points, end exclusive.

    Both are sorted by kind as listed in ``KINDS``, then by start. A null or
    empty text has none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    def find(texts: pa.Array) -> pa.Array:
        found = all_spans([t or "" for t in texts.to_pylist()], shared.value)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.StructArray.from_arrays([pa.array(
            [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans[side]] for spans in found],
            pa.list_(kind)) for side in (0, 1)], names=["base", "more"])

    sliced = by_slices(find)

    def run(texts: pa.Array) -> pa.Array:
        release()
        return sliced(texts)

    # Not to be run again for every use of its result.
    return F.arrow_udf(run, f"base {SPANS}, more {SPANS}").asNondeterministic()(text.cast("string"))


def mask_spans(text: str | None, spans: list[dict] | None) -> str | None:
    """One text with every span replaced by its kind, as in ``<email>``; overlapping spans become one."""
    if not spans:
        return text
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"<{span['kind']}>"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def masked(text: Column, spans: Column) -> Column:
    """``mask_spans`` of a text column and a column with its spans."""
    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string())

    return F.arrow_udf(run, "string").asNondeterministic()(text, spans)


def masked_text(text: Column, tagger: Tagger | None, documents: DataFrame) -> Column:
    """Whole texts with the spans of ``personal_spans`` masked, in one pass; a null text stays null."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    def mask(texts: pa.Array) -> pa.Array:
        whole = texts.to_pylist()
        found = all_spans([t or "" for t in whole], shared.value)
        return pa.array([mask_spans(t, [{"kind": KINDS[k], "start": a, "end": b} for side in spans for k, a, b in side])
                         for t, spans in zip(whole, found)], pa.string())

    sliced = by_slices(mask)

    def run(texts: pa.Array) -> pa.Array:
        release()
        return sliced(texts)

    return F.arrow_udf(run, "string").asNondeterministic()(text.cast("string"))
