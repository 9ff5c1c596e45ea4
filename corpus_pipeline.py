"""Cleans a corpus of documents and packs it for training, one stage after the other.

Each stage gets the documents that the one before it kept and returns the ones that it keeps, with
the same columns; the last returns the packed pieces. Results of stages are written as Parquet in the
folder that `spark.checkpoint.dir` names, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import language_id, near_duplicates, packing, repeated_text, toxicity
from marketmart.llm.frames import free_name
from marketmart.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not count as toxic, by a lexicon learned from all labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    known = spark.read.parquet(f"{folder}/documents.parquet")
    into = free_name(docs, "toxicity")
    scored = toxicity.score(docs, toxicity.fit(known, labels), into)
    return scored.filter(F.col(f"`{into}`.score") < toxicity.TOXIC).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told; those without a letter or between languages go."""
    into = free_name(docs, "language")
    model = language_id.fit(docs, language_id.default_pieces())
    found = language_id.identify(docs, model, into)
    return found.filter((F.col(f"`{into}`.lang") != "und") & (F.col(f"`{into}`.score") >= 0.5)).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id; of equal rows one."""
    groups = near_duplicates.group(docs)
    digest = free_name(docs, "digest")
    return (docs.join(groups.filter("not kept").select("doc_id"), "doc_id", "left_anti")
            .withColumn(digest, F.xxhash64("text")).dropDuplicates(["doc_id", digest]).select(docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the passages of over 50 words that occur again; n_chars follows the text."""
    into = free_name(docs, "repeats")
    found = repeated_text.remove_repeats(docs, 51, into, by_word=True)
    left = F.when(F.col("text").isNotNull(), F.make_valid_utf8(F.col(f"`{into}`.kept").cast("string")))
    changed = found.withColumn("text", left)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences of 2048 tokens, with their token ids."""
    return packing.pack(docs, packing.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_copy),
    ("repeated_text", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder` and return the packed pieces."""
    base = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
