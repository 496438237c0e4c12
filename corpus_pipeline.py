"""The corpus pipeline: documents pass through a sequence of stages, each stored before the next.

The stages drop poor documents, remove lines that repeat across documents, keep
one document of each group of near copies, drop documents that leak benchmark
texts, and turn what is left into token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.byte_pair_encoding import decode_ids, encode_texts, read_ranks
from rentlake.llm.decontamination import find_test_passages
from rentlake.llm.jobs import read_table
from rentlake.llm.line_dedup import remove_repeated_lines
from rentlake.llm.near_duplicates import near_duplicates
from rentlake.llm.quality_rules import MEASURES, good_documents
from rentlake.llm.scratch import written


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects. Those without text go."""
    return good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents less the lines that resemble earlier ones, with their new lengths.

    A document that loses lines goes if fewer than 50 words are left, the least that
    the quality rules ask for. What stays of a near copy is often no more than its few
    edited lines.
    """
    rest = remove_repeated_lines(docs, removed="removed lines")
    return (rest.where((F.col("removed lines") == 0) | (MEASURES["n_words"](F.col("text")) >= 50))
            .withColumn("n_chars", F.when(F.col("removed lines") == 0, F.col("n_chars")).otherwise(F.length("text")))
            .select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Of equal rows one stays. Where different texts share an id, they go only if
    all of them are copies. Rows without an id stay.
    """
    ids = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n")).where("doc_id is not null")
    special = written(ids.where("not kept or n > 1"), "copies")
    repeated = special.where("kept")
    return (docs.join(special, "doc_id", "left_anti").select(docs.columns)
            .union(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).distinct()))


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth of the words lie in 13-word windows of benchmark texts."""
    found = find_test_passages(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.size("test_passages.hit_words")
    return found.where((n_hit == 0) | (20 * n_hit < F.col("test_passages.n_words"))).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with token ids in place of their texts, checked by decoding them again.

    The ranks are the multilingual ones in the folder TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(docs.withColumn("bytes", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)), ranks,
                           keep=["doc_id", "lang", "source", "bytes"])
    decoded = decode_ids(encoded, ranks)
    return decoded.select("doc_id", "lang", "source", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          (F.sha2("decoded", 256) == F.col("bytes")).alias("decodes_exactly"))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated_documents),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is written and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
