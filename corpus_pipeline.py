"""The corpus pipeline: from raw documents to encoded training rows.

Each stage is a function of (spark, docs, root) that returns a DataFrame. Between stages
the rows are written as Parquet and read again, so that a stage never repeats an earlier
one's work and a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.config import new_output_dir, read_table
from pluvio.llm import bpe, jaccard, lines, mixing, queries, toxicity
from pluvio.llm.rowids import with_row_ids


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the toxicity chain, trained on the labelled ones, rejects."""
    chain = toxicity.fit_chain(docs, read_table(spark, root, "labels"), queries.CATEGORIES)
    scored = toxicity.score_toxicity(docs, chain, queries.CATEGORIES)
    return scored.where(F.col("p_toxic") < toxicity.THRESHOLD).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop template lines that recur across documents and count the characters anew."""
    kept = lines.drop_recurring_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents without an id come after the others, and rows with the same id are one document.
    """
    rows, _ = with_row_ids(docs)
    groups = jaccard.near_copy_groups(rows.select(F.col("row_id").alias("doc_id"), "text"))
    chosen = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(chosen, "row_id", "left_semi").dropDuplicates(["row_id"]).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents so that all sources have equal shares, in random order."""
    return mixing.mix_sources(docs, copy_column=None)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts as token ids."""
    coded = bpe.encode_texts(docs, queries.tokenizer_file(queries.RANK_FILE))
    return coded.select("doc_id", "source", "lang", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("line_dedup", without_boilerplate),
    ("near_copies", one_of_each_group),
    ("source_mix", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of `root`."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = f"{new_output_dir(spark, 'corpus')}/{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
