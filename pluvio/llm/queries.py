"""The operators applied to whole tables: functions of (spark, root).

`root` holds the input tables as `<name>.parquet`. Tokenizer files are looked up in the
folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.config import read_table
from pluvio.llm import alignment, bpe, conversations, exact, jaccard, lines, mixing, passages, tokencount, toxicity

#: The labelled categories, in chain order.
CATEGORIES = ("quality", "toxic")
RANK_FILE, PIECE_FILE = "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a chain trained on the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    chain = toxicity.fit_chain(docs, read_table(spark, root, "labels"), CATEGORIES)
    scored = toxicity.score_toxicity(docs, chain, CATEGORIES)
    return scored.select("doc_id", "p_quality", "p_toxic", (F.col("p_toxic") >= toxicity.THRESHOLD).alias("toxic"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return tokencount.count_tokens(docs, tokenizer_file(PIECE_FILE)).select("doc_id", "n_tokens")


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every maximal logged conversation as one formatted text."""
    return conversations.format_conversations(read_table(spark, root, "conversations"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the template lines that recur across documents."""
    return lines.drop_recurring_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents: the older half is the snapshot, the newer half arrives."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    middle = F.lit(docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0])
    newer = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    classes = exact.deduplicate(docs.where(~newer), docs.where(newer))
    return classes.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = bpe.encode_texts(docs, tokenizer_file(RANK_FILE))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All sources at equal shares of the characters, repeated and shuffled."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    kept = passages.drop_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard.near_copy_groups(read_table(spark, root, "documents").select("doc_id", "text"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens correspond in every document, and how usual their links are."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    index = alignment.build_index(docs, tokenizer_file(BYTE_LEVEL_FILE), tokenizer_file(PIECE_FILE), digests=True)
    return alignment.score_documents(index).withColumnRenamed("groups", "groups_sha256")
