"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder) and works on all that the stage before
has kept. ``run`` writes each stage's result to the shared folder and reads it
again, so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import language, lines, packing, pii, simhash
from transitlake.llm.queries import table, word_tokenizer
from transitlake.llm.storage import settled

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """The columns of documents around a new text."""
    return docs.select("doc_id", F.col(text).alias("text"), "lang", "source",
                       F.char_length(text).cast("long").alias("n_chars"))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set every document's language; those without a recognisable one go."""
    docs = docs.select(*COLUMNS)
    model = language.fit_languages(docs)
    found = docs.withColumn("found", language.predicted_language(F.col("text"), model, docs))
    found = found.where((F.col("found.lang") != "und") & (F.col("found.score") >= 0.5))
    return found.withColumn("lang", F.col("found.lang")).select(*COLUMNS)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Long lines that many documents share stay only in the last of them."""
    return _with_text(lines.drop_repeated_lines(docs.select(*COLUMNS)), "cleaned.text")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group stays: one with the smallest id, or without an id if none has one.

    Rows count one by one, so of rows that share an id and a group only one stays.
    """
    docs = settled(docs.select(*COLUMNS).withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    groups = simhash.near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), shingle=3, radius=3)
    first = groups.where("doc_id.row = component_id.row").select("doc_id.row")
    return docs.join(first, "row", "left_semi").select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data gives way to the name of its kind."""
    docs = docs.select(*COLUMNS)
    return _with_text(docs.withColumn("masked", pii.masked_text(F.col("text"), pii.fit_tagger(docs), docs)), "masked")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenized documents in full sequences of 2048 ids."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, folder), name)
    return docs
