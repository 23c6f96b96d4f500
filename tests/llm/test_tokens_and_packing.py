"""Encoding against the tokenizers library, and packing checked piece by piece."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transitlake.llm import chunks
from transitlake.llm.bpe import TokenAutomaton, WordCodec, compiled, decoded, encode_texts
from transitlake.llm.packing import HarmonicPacker, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, ids string, length int"
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "The cat's <|endoftext|> SAT!!"), (5, "naïve Straße ΣΑΣ 日本 e\u0301 \x1c\x85x"),
       (6, "word " * 30000), (7, "x" * 20000), (8, "same"), (8, "same"), (None, "no id"), (9, "$$$%%%&&& 123,456.")]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in ODD], SCHEMA).repartition(3)


def want_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_automaton_follows_merge_order():
    merges = [("a", "b"), ("b", "c."), ("a", "a"), ("ab", "a")]
    vocab = {t: n for n, t in enumerate(["a", "b", "c", "a.", "b.", "c.", "ab", "bc.", "aa", "aba"])}
    automaton = TokenAutomaton(vocab, merges, ".")
    spelled = {i: t for t, i in vocab.items()}
    assert [spelled[t] for t in automaton.encode("abc")] == ["ab", "c."]
    assert [spelled[t] for t in automaton.encode("aaaab")] == ["aa", "aa", "b."]
    assert [spelled[t] for t in automaton.encode("ababaa")] == ["ab", "aba", "a."]


def test_search_tries_few_pieces_of_a_word(tokenizer):
    """A word's path is found by following its own beginnings, not by trying every piece of it."""
    with open(FILE, encoding="utf-8") as file:
        automaton = compiled(file.read())
    looked_up = []

    class Counted(dict):
        def get(self, key, default=None):
            looked_up.append(key)
            return super().get(key, default)

    for name, value in list(vars(automaton).items()):
        if isinstance(value, dict) and value and all(isinstance(k, str) for k in value):
            setattr(automaton, name, Counted(value))
    word = "thentionouerstrengthanding" * 4
    tokens = automaton.encode(word + "q")
    assert tokens == want_ids(tokenizer, word + "q")
    assert len(looked_up) < 6 * len(word)


def test_full_memo_keeps_its_newer_words(monkeypatch, tokenizer):
    monkeypatch.setattr(chunks, "MEMO_CHUNKS", 8)
    monkeypatch.setattr(chunks, "MEMO_WORDS", 8)
    with open(FILE, encoding="utf-8") as file:
        encoder = WordCodec(file.read()).encoder
    encoded = []
    encode = encoder.encode_word
    encoder.encode_word = lambda word: encoded.append(word) or encode(word)
    for n in range(60):
        text = f"the {'abcdefghij'[n % 10] * (n // 10 + 2)}"
        assert np.frombuffer(encoder.ids(text.encode()), "<u4").tolist() == want_ids(tokenizer, text)
    assert encoded.count("the") == 1


def test_codec_matches_library_on_random_text(tokenizer):
    with open(FILE, encoding="utf-8") as file:
        codec = WordCodec(file.read())
    rng = random.Random(1)
    letters = "aabbcdeehilnorstt 'éßÉİ’!.,$-_#012日カ😀\u0301\u00a0\x1d"
    for _ in range(1500):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 50)))
        ids = codec.encoder.ids(text.encode())
        want = want_ids(tokenizer, text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert codec.decode(ids) == tokenizer.decode(want, skip_special_tokens=False)


def test_odd_documents_encode_and_decode(odd, tokenizer):
    coded = encode_texts(odd, FILE)
    rows = coded.select("doc_id", "ids", decoded(F.col("ids"), FILE, odd).alias("back")).collect()
    got = sorted((r["doc_id"] or 0, np.frombuffer(r["ids"], "<u4").tolist(), r["back"]) for r in rows)
    want = sorted((i or 0, ids := want_ids(tokenizer, t), tokenizer.decode(ids, skip_special_tokens=False)) for i, t in ODD)
    assert got == want


def test_packed_pieces_rebuild_every_document(odd, tokenizer):
    rows = pack_documents(odd, FILE, capacity=256).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
        assert len(r["ids"]) == 4 * r["length"] > 0
    for doc, text in ODD:
        pieces = sorted(documents[doc], key=lambda r: r["start"])
        copies = 2 if doc == 8 else 1
        ids = [i for r in pieces for i in np.frombuffer(r["ids"], "<u4").tolist()]
        assert len(ids) == copies * (len(want_ids(tokenizer, text)) + 1)
        if copies == 1:
            assert ids == want_ids(tokenizer, text) + [1]
            assert [r["start"] for r in pieces] == [0, *np.cumsum([r["length"] for r in pieces])[:-1]]
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in pieces] == [0, *np.cumsum([r["length"] for r in pieces])[:-1]]
        size = sum(r["length"] for r in pieces)
        assert size <= 256 and size & (size - 1) == 0


def test_classes_hold_a_fixed_number_of_documents():
    packer = HarmonicPacker(capacity=12)
    done = [p for doc in range(6) for p in packer.add(doc, np.full(4, doc, "<u4"))]
    assert [(p[0], p[4], p[5]) for p in done] == [(0, 0, 0), (1, 0, 4), (2, 0, 8), (3, 1, 0), (4, 1, 4), (5, 1, 8)]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert pack_documents(none, FILE).collect() == []
    assert encode_texts(none, FILE).collect() == []
