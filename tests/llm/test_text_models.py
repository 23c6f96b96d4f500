"""Language, quality and personal data: held-out accuracy, exact bounds and brute-force patterns."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from transitlake.llm import language, pii, quality

WORDS = {"aa": "lorem ipsum dolor sit amet quis nostrud", "bb": "krk wolf drei zug stark brot kraft", "cc": "ooka nuo liiu saa moi hyva kyla"}


def texts(n, seed=0):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(list(WORDS))
        yield i, " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "", "x"]) for _ in range(12)) + ".", lang


def test_language_of_held_out_and_odd_texts(spark):
    frame = spark.createDataFrame(list(texts(300)), "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    odd = spark.createDataFrame([(1000, None, "aa"), (1001, "", None), (1002, "12 .. !", "aa"), (1003, "日本語", None),
                                 (1004, "krk " * 50000, None)], "doc_id long, text string, lang string")
    model = language.fit_languages(frame.where("doc_id < 150").unionByName(odd, allowMissingColumns=True))
    rows = frame.where("doc_id >= 150").unionByName(odd, allowMissingColumns=True)
    found = rows.select("doc_id", "lang", language.predicted_language(F.col("text"), model, rows).alias("f")).collect()
    held = [r for r in found if r["doc_id"] < 1000]
    assert sum(r["lang"] == r["f"]["lang"] for r in held) > 0.95 * len(held)
    by_id = {r["doc_id"]: r["f"] for r in found}
    assert all(by_id[i]["lang"] == "und" and by_id[i]["score"] == 0 for i in (1000, 1001, 1002))
    assert by_id[1003]["lang"] in WORDS and by_id[1004]["lang"] == "bb"
    assert all(0 <= r["f"]["score"] <= 1 for r in found)


def test_unseen_words_back_off_to_shorter_pieces():
    model = language.LanguageModel([("aa", "wonderful", 9), ("bb", "zzzz", 9)])
    assert model.evidence("wonderful") == [model.words["wonderful"]]
    first = model.scores[model.evidence("wonderland")].mean(0)
    assert first[0] > first[1] and model.evidence("日本") == []


def test_language_without_training_data(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.fit_languages(none)
    rows = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert rows.select(language.predicted_language(F.col("text"), model, rows)).first()[0]["lang"] == "und"


def test_counts_of_texts():
    text = "a b c a b c\n# x\n\n# x\n"
    assert quality.text_counts(text.encode())[:5] == (10, 10, 2, 1, 6)
    assert quality.text_counts("é ñ".encode())[:2] == (2, 2)
    assert quality.text_counts(None) == quality.text_counts(b" \n ") == (0,) * 7
    rng = random.Random(6)
    for _ in range(200):
        words = [rng.choice("abc").encode() for _ in range(rng.randint(0, 14))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        want = {i + d for i, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)}
        assert quality.repeated_words(words) == len(want)


def test_cutoffs_are_proven():
    assert abs(quality.binomial_at_most(2, 10, 0.3) - 0.38278) < 1e-4
    assert quality.certified_cutoff({150: 400}, 0.01, 1e-3) == 0
    assert quality.certified_cutoff({150: 2000}, 0.01, 1e-3) == quality.STEPS // 2
    cut = quality.certified_cutoff({10: 3, 40: 30, 150: 3000}, 0.01, 1e-3)
    assert cut == 40


def test_quality_keeps_good_and_drops_bad(spark):
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(6000):
        good = rng.random() < 0.8
        words = ["".join(rng.choice("abcdefgh") for _ in range(5)) + ("" if good else "%%%") for _ in range(60)]
        rows.append((i, " ".join(words), rng.choice(["aa", None]), "clash"))
        labels.append((i, int(good)))
    rows += [(9000, None, "aa", "x"), (9001, "", None, "x"), (9002, "again " * 500, "zz", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")
    known = spark.createDataFrame(labels + [(9001, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r["kept"] for r in quality.judge_quality(frame, known).collect()}
    assert len(got) == len(rows) and not (got[9000] or got[9001] or got[9002])
    good = [got[i] for i, q in labels if q]
    bad = [got[i] for i, q in labels if not q]
    assert np.mean(good) >= 0.99 and np.mean(bad) < 0.05
    unlabelled = quality.judge_quality(frame, known.where("false")).where("kept").count()
    assert unlabelled == 6000


def test_strata_share_the_error_and_use_all_labels(spark):
    rng = random.Random(12)
    rows, labels = [], []
    for i in range(4 * 600):
        good = i % 600 < 480
        words = ["".join(rng.choice("abcdefgh") for _ in range(5)) + ("" if good else "%%%") for _ in range(60)]
        rows.append((i, " ".join(words), f"l{i // 600}"))
        labels.append((i, int(good)))
    rows += [(9000 + i, rows[i][1], "rare") for i in (0, 599)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = quality.judge_quality(frame, spark.createDataFrame(labels + [(9000, 1)], "doc_id long, quality int"))
    got = {r["doc_id"]: r["kept"] for r in judged.collect()}
    for n in range(4):
        part = labels[600 * n:600 * n + 600]
        assert np.mean([got[i] for i, q in part if q]) >= 0.99 and np.mean([got[i] for i, q in part if not q]) < 0.05
    assert got[9000] and got[9599]  # too few labels to prove a cutoff
    assert quality.proving_strata({"a": 437, "b": 900, "c": 5}, 0.01, 0.05) == ["b", "a"]
    assert quality.proving_strata({"a": 298}, 0.01, 0.05) == []


def reference_spans(text):
    """The patterns as plain regular expressions, with their checks."""
    kinds = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    return [(k, *m.span()) for k, p in enumerate(kinds) for m in re.finditer(p, text) if pii.valid(k, m[0])]


def test_patterns_match_plain_expressions():
    rng = random.Random(8)
    parts = ["a", "b.c", "@", "x.com", ".", " ", "-", "+", "1", "4111111111111111", "255", "256", "(017)", "555", "é", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert sorted(pii.base_spans(text)) == sorted(reference_spans(text)), text
    assert pii.base_spans("9" * 200000 + "a" * 200000) == []


def test_tagger_finds_numbers_in_other_forms(spark):
    # Names, addresses and numbers are made up for the test.
    rng = random.Random(9)

    def card():
        digits = [4] + [rng.randrange(10) for _ in range(14)]
        check = next(c for c in range(10) if pii.valid(2, "".join(map(str, digits + [c]))))
        return "".join(map(str, digits + [check]))

    made = [lambda: card(), lambda: f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}",
            lambda: f"ann.{rng.randrange(99)}@mail.example.com", lambda: ".".join(str(rng.randrange(1, 255)) for _ in range(4)),
            lambda: str(rng.randrange(9999)), lambda: f"id {rng.getrandbits(80):x}"]
    rows = [(i, f"some words then {rng.choice(made)()} and more words") for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = pii.fit_tagger(frame)
    dotted = ["pay with " + ".".join(re.findall("....", card())) + " today please" for _ in range(60)]
    found = [more for _, more in pii.all_spans(dotted, tagger)]
    assert sum(any(kind == 2 for kind, _, _ in spans) for spans in found) >= 40
    clean = [f"in the year {rng.randrange(1500, 2100)} there were {rng.randrange(99)} of them" for _ in range(100)]
    assert all(not base and not more for base, more in pii.all_spans(clean, tagger))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "no signs"), (4, "call +1 (017) 555-7713 or a@b.co")], "doc_id long, text string")
    spans = pii.personal_spans(F.col("text"), tagger, odd)
    got = {r["doc_id"]: r["m"] for r in odd.select("doc_id", pii.masked(F.col("text"), spans["base"]).alias("m")).collect()}
    assert got == {1: None, 2: "", 3: "no signs", 4: "call <phone> or <email>"}
    whole = odd.select("doc_id", pii.masked_text(F.col("text"), None, odd).alias("m"))
    assert {r["doc_id"]: r["m"] for r in whole.collect()} == got
    assert pii.fit_tagger(frame.where("false")) is None


def test_tagger_learns_from_the_whole_table(spark):
    # Addresses and numbers are made up for the test; the only cards come after many years and repeated addresses.
    years = [f"in the year {i} it rained" for i in range(5000)] + ["write to ann@mail.example.com today"] * 3000
    cards = [f"pay with {n} today please" for n in range(4111111111110000, 4111111111114000) if pii.valid(2, str(n))]
    frame = spark.createDataFrame([(t,) for t in years + cards], "text string").coalesce(1)
    tagger = pii.fit_tagger(frame)
    dotted = ["pay with " + ".".join(re.findall("....", re.findall("[0-9]+", t)[0])) + " today please" for t in cards[::20]]
    found = [more for _, more in pii.all_spans(dotted, tagger)]
    assert sum(any(kind == 2 for kind, _, _ in spans) for spans in found) > len(dotted) / 2


def test_windows_cover_a_long_stretch():
    rows, starts = pii.windows(np.arange(150) % 12)
    assert rows.shape == (len(starts), pii.WINDOW) and starts[-1] + pii.WINDOW >= 150
    assert (rows[1] == (np.arange(32, 96) % 12)).all()


def test_cards_side_by_side_are_both_masked(spark):
    """The pattern takes two numbers with a blank between for one; numbers that are no cards stay."""
    def card(n: int) -> str:
        # Made up for the test: fifteen digits and the check digit that fits.
        return next(c for c in (f"{4 * 10**14 + n * 7919:015d}{d}" for d in range(10)) if pii.valid(2, c))

    texts = [f"paid with {card(n)} in the shop at noon {n}" for n in range(300)] + [f"in the year 19{n:02d} it rained" for n in range(99)]
    texts += [f"cards {card(900)} {card(901)} were lost", "the sum of 1234567890123456 1234567890123456 was wrong"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r[0] for r in frame.orderBy("doc_id").select(pii.masked_text(F.col("text"), pii.fit_tagger(frame), frame)).collect()]
    assert found[-2:] == ["cards <card> <card> were lost", texts[-1]]
