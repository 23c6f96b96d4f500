"""Clause outcomes of the toxicity grammar, and learning from labelled texts.

All texts are made up for the tests, insults included.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from transitlake.llm import toxicity as tox

LEXICON = tox.Lexicon({"fool": 2.0, "oaf": 3.0, "foolscap": 0.0}, {"fool": 1.5})


def outcomes(text: str) -> dict[str, float]:
    return {o: w for o, w in zip(tox.OUTCOMES, LEXICON.clauses(text)) if w}


def test_clauses_count_by_what_they_say():
    assert outcomes("What a fool.") == {"insult": 2}
    assert outcomes("You oaf! A fool.") == {"aimed insult": 3, "insult": 2}
    assert outcomes("He is not a fool. You fool") == {"denied": 2, "aimed insult": 2}
    assert outcomes("She said he was a fool") == {"quoted": 2}
    assert outcomes("I will kill you.") == {"threat": tox.THREAT_WEIGHT}
    assert outcomes("They kill time") == {"threat": tox.THREAT_WEIGHT}
    assert outcomes("Kill the process; restart") == {}


def test_inflections_follow_the_stem_and_known_words_do_not():
    assert outcomes("foolish") == {"insult": 1.5}
    assert outcomes("foolscap fo") == {}
    assert outcomes("") == {}


def test_composition_equals_one_machine_after_the_other():
    first, then = tox._negation(), tox._report()
    letters = "oiktnr"
    both = tox.compose(first, then, letters)
    draw = random.Random(3)
    for _ in range(200):
        a, b, ab = first.start, then.start, both.start
        for letter in draw.choices(letters, k=12):
            a, between = first.step(a, letter)
            b, want = then.step(b, between)
            ab, got = both.step(ab, letter)
            assert got == want


def labelled(spark, rows: int, seed: int):
    draw = random.Random(seed)
    plain = [a + b for a in ("ta", "mi", "so", "re", "lu") for b in ("ren", "lop", "dis", "va", "ke", "mon")]
    found = []
    for n in range(rows):
        words, toxic = draw.choices(plain, k=40), n % 5 == 0
        for _ in range(4 if toxic else 0):
            words.insert(draw.randrange(len(words)), "zork" + draw.choice(["", "ig", "en", "ast", "um"]))
        found.append((n, " ".join(words), int(toxic)))
    return spark.createDataFrame(found, "doc_id long, text string, toxic int")


def test_insults_are_learned_and_found_in_new_texts(spark):
    texts = labelled(spark, 400, 1)
    model = tox.fit_toxicity(texts, texts)
    new = labelled(spark, 200, 2).withColumn("score", tox.toxicity(F.col("text"), model))
    assert new.where((F.col("score") >= 0.7) != (F.col("toxic") == 1)).count() == 0
    assert new.where("score < 0 or score > 1").count() == 0


def test_copies_of_a_toxic_text_do_not_teach_its_words(spark):
    texts = labelled(spark, 400, 1)
    copies = spark.range(1000, 1300).select(F.col("id").alias("doc_id"), F.lit("harbour lantern zorkig zorken meadow").alias("text"),
                                            F.lit(1).alias("toxic"))
    texts = texts.union(copies)
    model = tox.fit_toxicity(texts, texts)
    assert not {"harbour", "lantern", "meadow"} & set(model.lexicon.words)


def test_odd_tables(spark):
    odd = spark.createDataFrame([(1, None, 1), (None, "a", 0), (2, "", None), (2, "x", 0)], "doc_id long, text string, toxic int")
    for frame in (odd, odd.limit(0), odd.where("toxic = 0")):
        model = tox.fit_toxicity(frame, frame)
        scores = [r[0] for r in odd.select(tox.toxicity(F.col("text"), model)).collect()]
        assert len(scores) == 4 and all(0 <= s < 0.7 for s in scores)
