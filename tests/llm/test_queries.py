"""Whole query results over the odd tables, against plain versions that look at one text after the other."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_duplicates import components
from transitlake.llm import queries
from transitlake.llm.simhash import text_fingerprint

BLANKS = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    """Every document's text by id, a null one as it is."""
    return {r.doc_id: r.text for r in queries.table(spark, folder, "documents").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def tokenizer():
    loaded = Tokenizer.from_file(queries.word_tokenizer())
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def rows(frame, key="doc_id"):
    got = frame.collect()
    found = {r[key]: r.asDict() for r in got}
    assert len(found) == len(got)
    return found


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_tokens_and_packed_pieces(spark, folder, texts, tokenizer):
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    found = rows(queries.token_digests(spark, folder))
    assert {i: (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for i, r in found.items()} == {
        i: (len(v), sha256(np.array(v, "<u4").tobytes()), sha256(tokenizer.decode(v, skip_special_tokens=False).encode()))
        for i, v in ids.items()}

    pieces, filled = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        piece = (ids[r.doc_id] + [1])[r.start:r.start + r.length]
        assert (r.length, r.ids_crc32) == (len(piece), zlib.crc32(np.array(piece, "<u4").tobytes()))
        assert r.doc_tokens == len(ids[r.doc_id]) + 1
        pieces[r.doc_id].append((r.start, r.length))
        filled[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for parts, size in [(p, len(ids[i]) + 1) for i, p in pieces.items()] + [(p, None) for p in filled.values()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end == size or size is None and end <= 2048


def test_quality_counts(spark, folder, texts):
    for i, r in rows(queries.quality_verdicts(spark, folder)).items():
        text = texts[i] or ""
        words = WORD.findall(text)
        threes = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(threes)
        repeated = {k + d for k, three in enumerate(threes) if often[three] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)
        assert not (failed and r["kept"])


def test_near_duplicate_groups(spark, folder, texts):
    prints = {i: text_fingerprint((t or "").encode()) for i, t in texts.items()}
    ids, values = np.array(list(prints)), np.array(list(prints.values()), np.uint64)
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 3)
    group = components(ids.tolist(), ids[near].tolist())
    found = rows(queries.fingerprint_groups(spark, folder))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {
        i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_vector_groups(spark, folder):
    table = queries.table(spark, folder, "embeddings").toPandas()
    vectors = {}
    for i, v in zip(table["vec_id"].tolist(), table["embedding"]):
        v = np.array([] if v is None else v, float)
        if len(v) and np.isfinite(v).all() and v.any():
            vectors[i] = v / np.linalg.norm(v)
    ids, stacked = np.array(list(vectors)), np.stack(list(vectors.values()))
    near = [(a, b) for a, b in ids[np.argwhere(stacked @ stacked.T >= 0.95)].tolist() if a != b]
    links, group = Counter(a for a, _ in near), components(table["vec_id"].tolist(), near)
    found = rows(queries.vector_groups(spark, folder), "vec_id")
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (links[i], first, first == i) for i, first in group.items()}


def test_repeated_lines(spark, folder, texts):
    def key(line):
        return lowered(line.strip(BLANKS))

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = rows(queries.line_digests(spark, folder))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        lines = (texts[i] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (r["n_lines"], r["n_dropped"], r["kept_sha256"]) == (
            len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()))


def test_addresses(spark, folder):
    urls = {r.page_id: r.url for r in queries.table(spark, folder, "pages").select("page_id", "url").collect()}
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    for i, r in rows(queries.url_verdicts(spark, folder), "page_id").items():
        host, path = re.match(r"([^/?#]*)([^?#]*)", (urls[i] or "").partition("://")[2], re.S).groups()
        host = lowered(host)
        fits = [(len(h + p), h + p, v) for v, h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        assert (r["host"], r["path"]) == (host, path)
        assert r["rule"] == (max(fits)[1] if fits else None)
        assert r["verdict"] == max(fits)[2] if fits else r["verdict"] in ("allow", "block")


def test_languages(spark, folder, texts):
    labels = {r.doc_id: r.lang for r in queries.table(spark, folder, "documents").select("doc_id", "lang").collect()}
    found = rows(queries.document_languages(spark, folder))
    assert found.keys() == texts.keys()
    right = []
    for i, r in found.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1
        lettered = any(c.isalpha() for c in texts[i] or "")
        assert (r["lang_pred"] == "und") == (not lettered)
        if r["held_out"] and lettered and labels[i]:
            right.append(r["lang_pred"] == labels[i])
    assert np.mean(right) > 0.95


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, folder, texts):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(d := re.sub("[^0-9]", "", t)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15)}
    found = rows(queries.personal_data(spark, folder))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        spans = [(kind, m.start(), m.end()) for kind, (pattern, holds) in kinds.items()
                 for m in re.finditer(pattern, texts[i] or "") if holds(m[0])]
        listed = [":".join(map(str, s)) for s in spans]
        assert r["base_sha256"] == sha256(",".join(listed).encode())
        assert [r[f"n_{kind}"] for kind in kinds] == [sum(s[0] == kind for s in spans) for kind in kinds]
        assert set(listed) <= set(r["spans"].split(","))


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in queries.table(spark, folder, "pages").select("page_id", "html").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    found = rows(queries.archived_pages(spark, folder), "page_id")
    assert {i: tuple(r.values())[1:] for i, r in found.items()} == {
        i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if first[p] == i else "revisit",
            None if first[p] == i else first[p]) for i, p in pages.items()}


def test_pipeline_stages_on_odd_rows(spark, folder):
    """Null, empty, repeated and unlabelled rows pass every stage, and clean documents stay."""
    clean = "The committee met on Tuesday and agreed that the new bridge should open before the end of the summer."
    other = "Le comité a décidé que le nouveau pont doit ouvrir avant la fin de cet été, malgré les retards du chantier."
    # The address is made up for the test.
    odd = [(1, None), (2, ""), (3, clean), (3, clean), (4, "12 34"), (5, other + " Écrivez à someone@example.org."), (None, other)]
    docs = queries.table(spark, folder, "documents").select(*corpus_pipeline.COLUMNS)
    added = spark.createDataFrame([(None if i is None else 10**9 + i, t, None, None, None) for i, t in odd], docs.schema)
    docs = docs.union(added)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        kept[name] = docs = docs.persist()
    ids = {name: Counter(r.doc_id - 10**9 for r in frame.where("doc_id > 1000000000").select("doc_id").collect())
           for name, frame in kept.items()}
    assert ids["language"] == {3: 2, 5: 1} and ids["lines"] == ids["language"]
    assert ids["near_duplicates"] == {3: 1, 5: 1} and ids["personal_data"] == ids["near_duplicates"]
    assert set(ids["packing"]) == {3, 5}
    masked = {r.doc_id - 10**9: r.text for r in kept["personal_data"].where("doc_id > 1000000000").collect()}
    assert masked[3] == clean and "someone" not in masked[5] and masked[5].startswith(other)
    for frame in kept.values():
        frame.unpersist()


def test_pipeline_of_an_empty_table(spark, folder):
    docs = queries.table(spark, folder, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
