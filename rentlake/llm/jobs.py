"""The corpus operators applied to whole tables.

Each job takes (spark, tables_dir), reads every row of its tables, and returns
one row per document or page, with long results given as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.byte_pair_encoding import decode_ids, encode_texts, read_ranks
from rentlake.llm.decontamination import find_test_passages
from rentlake.llm.exact_copies import exact_copies
from rentlake.llm.licences import find_licences
from rentlake.llm.line_dedup import remove_repeated_lines
from rentlake.llm.main_text import main_texts
from rentlake.llm.near_duplicates import near_duplicates
from rentlake.llm.periodic_runs import without_runs
from rentlake.llm.quality_rules import MEASURES, order_rules, rejected_by, text_of
from rentlake.llm.scratch import written
from rentlake.llm.secret_scan import KINDS, find_secrets
from rentlake.llm.toxicity import fit_on_labels, score_toxicity
from rentlake.llm.whitening import covariance_error, fit_whitening, whiten


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def sha256(value: Column) -> Column:
    """Lowercase hex of the digest."""
    return F.sha2(value.cast("binary"), 256)


def tokenise_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them.

    ``vocabulary`` is a rank file; by default the multilingual one in TOKENIZER_DIR.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), ranks, keep=["doc_id"])
    return decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha256(F.col("token_ids")).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4, similarity=0.8)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in 13-word windows of benchmark texts.

    A document is contaminated when they are at least a twentieth of its words.
    """
    found = find_test_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                               keep=["doc_id"], window=13)
    n_hit = F.size("test_passages.hit_words").cast("long")
    return found.select(
        "doc_id", F.col("test_passages.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("test_passages.items").cast("long").alias("n_items"),
        sha256(F.array_join("test_passages.items", ",")).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("test_passages.n_words"))).alias("contaminated"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain secrets of every document by kind, with a digest, and all spans including those in encoded text."""
    def spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of_kind(kind: str) -> Column:
        return F.filter(plain, lambda s: s.kind == kind)

    plain = F.filter("secrets", lambda s: s.layers == "")
    return find_secrets(read_table(spark, tables_dir, "documents"), keep=["doc_id"]).select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        sha256(spans(plain)).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from labels of three quarters of the ids.

    The quarter whose ids have the remainder 2 is held out for measuring accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, model, name="score", keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words, symbols and repetitions in every document, and the verdict of the quality rules.

    ``base_failed`` marks documents of fewer than 50 words, and those of which more
    than half the words are repeated.
    """
    docs = read_table(spark, tables_dir, "documents")
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(name: str) -> Column:
        """Measures that are shown are there for every text; others are taken where a rule gets to ask for them."""
        return F.col(name) if name in shown else MEASURES[name](text_of("text"))

    counts = docs.select("doc_id", "text", *[MEASURES[name](text_of("text")).cast("long").alias(name) for name in shown])
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # What fails here is dropped whatever the rules say, so they aren't asked.
    kept = F.when(base_failed, False).otherwise(rejected_by(order_rules(docs), measure).isNull())
    return counts.select("doc_id", *shown, base_failed.alias("base_failed"), kept.alias("kept"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or contains, each once and in alphabetical order."""
    found = find_licences(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", F.size("licences").cast("long").alias("n_licences"),
                        F.array_join(F.array_sort(F.array_distinct("licences.licence")), ",").alias("licences"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text less the lines that resemble earlier ones, with the number of lines removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, removed="n_removed").select("doc_id", "n_removed", "text")


def documents_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one stays of those with the same text, and how many they are."""
    return exact_copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def repeating_documents(docs: DataFrame) -> DataFrame:
    """The longest stretch of repeating words in every text, with digests of all of them and of the text without the repeats."""
    found = without_runs(docs, keep=["doc_id"])
    runs = F.col("repetition.runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), sha256(F.array_join(lines, "")).alias("runs_sha256"),
        sha256(F.col("repetition.text")).alias("collapsed_sha256"))


def whitened_vectors(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every whole-numbered vector along each whitening component, with its squared distance from the mean.

    The distance is taken between n times the vector and the sum of all, so it is a
    whole number. ``vectors`` has a ``vec_id`` and an array ``x``, without NULLs.
    """
    model = fit_whitening(vectors, "x", components)
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: F.lit(model.n) * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d)
    white = written(whiten(vectors, model, "x", "whitened").select("vec_id", deviation.alias("deviation"), "whitened"), "whitened")
    explained = F.array(*[F.lit(float(v)) for v in model.explained]).cast("array<double>")
    error = covariance_error(white, "whitened", len(model.explained))
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error")))
