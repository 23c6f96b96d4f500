"""The training-data operators applied to a folder of tables.

Every function takes a session and a folder that holds ``documents``,
``labels``, ``embeddings`` and ``pages`` as Parquet, runs its operator over the
whole table and returns compact rows: digests stand for long results. The word
tokenizer's file is read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import bpe, language, lines, packing, pii, quality, simhash, toxicity, urls, vectors, warc
from transitlake.session import run_folder

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids packed into sequences of 2048, one row per piece."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether it passes the quality rules."""
    judged = quality.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "stratum", "score")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every text encoded and decoded again: the number of ids, and digests of both results."""
    documents = table(spark, folder, "documents")
    encoded = bpe.encode_texts(documents, word_tokenizer())
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decoded(F.col("ids"), word_tokenizer(), documents), 256).alias("decoded_sha256"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle=3, radius=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's close neighbours and group; the first of each group is kept."""
    groups = vectors.near_vectors(table(spark, folder, "embeddings"), cosine=0.95)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that other documents repeat."""
    cleaned = lines.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "cleaned.n_lines", "cleaned.n_dropped",
                          F.sha2(F.col("cleaned.text").cast("binary"), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address, by rules and by its aliases."""
    pages = table(spark, folder, "pages")
    return urls.judge_urls(pages, urls.page_links(pages), RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents is held out of training."""
    documents = table(spark, folder, "documents").withColumn(
        "held_out", F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0)
    model = language.fit_languages(documents.where("not held_out"))
    found = documents.withColumn("found", language.predicted_language(F.col("text"), model, documents))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: pattern matches by kind, and all spans with the tagger's."""
    documents = table(spark, folder, "documents")
    found = documents.select("doc_id", pii.personal_spans(
        F.col("text"), pii.fit_tagger(documents), documents).alias("s"))

    def of_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda s: s["kind"] == kind)

    counts = [F.size(of_kind(F.col("s.base"), k)).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    ordered = F.concat(*[F.array_sort(of_kind(F.concat("s.base", "s.more"), k)) for k in pii.KINDS])
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("s.base")), 256).alias("base_sha256"),
                        _listed(ordered).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back."""
    path = run_folder(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a third of the documents is held out of training."""
    documents = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = toxicity.fit_toxicity(documents, table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
