"""Repeated lines removed from texts by an exact set-similarity join.

The tokens of a line are its distinct five-word shingles; a shorter line is one
token. A line goes when an earlier line of any document has a Jaccard similarity
of at least ``similarity`` with it. Lines with equal token sets form a class and are
settled by grouping. For the others, each class orders its tokens by their
rarity in the whole corpus. Similar classes share a token within a short
prefix; the length and positional filters, and a filter on how many tokens the
sets must differ in at least, remove most of those that share one by chance. The
Jaccard similarity of the full sets decides.

The lines of a class that is known to be a repeat are compared no further, so
a large group of variants costs about one comparison for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.near_duplicates import similar_pairs
from rentlake.llm.scratch import ShortLivedTables, written
from rentlake.llm.set_join import least_overlap
from rentlake.llm.text_batches import SPACED_WORDS, annotate, mixed, word_codes

WIDTH = 5
# Tokens are counted by the first bits of their codes, so the table of counts has a fixed size.
COUNT_BITS = 16
_REST_BITS = np.uint64(64 - COUNT_BITS)
_REST = (np.uint64(1) << _REST_BITS) - np.uint64(1)

LINES = T.ArrayType(T.StructType([
    T.StructField("at", T.IntegerType()),
    T.StructField("set", T.LongType()),
    T.StructField("set_check", T.LongType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("parity", T.LongType()),
    T.StructField("prefix", T.ArrayType(T.LongType())),
]))


def line_tokens(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all lines, and the line number of each.

    They are the codes of a line's shingles. A line of fewer than five words has
    one token for all of them, and one without words has none.
    """
    codes, offsets = word_codes(lines, SPACED_WORDS)
    n_words = np.diff(offsets)
    short = np.flatnonzero((n_words > 0) & (n_words < WIDTH))
    wholes = n_words[short].astype(np.uint64)
    for i in range(WIDTH - 1):
        more = n_words[short] > i
        wholes[more] = mixed(wholes[more] * np.uint64(3) + codes[offsets[short[more]] + i])
    tokens = np.zeros(max(0, len(codes) - WIDTH + 1), np.uint64)
    for i in range(WIDTH):
        tokens = mixed(tokens * np.uint64(3) + codes[i:i + len(tokens)])
    line = np.repeat(np.arange(len(lines)), n_words)
    firsts = line[:len(tokens)]
    inside = firsts == line[WIDTH - 1:]
    return np.concatenate([tokens[inside], wholes]), np.concatenate([firsts[inside], short])


def rarity_ranks(docs: DataFrame, text: str) -> np.ndarray:
    """The place of each group of token codes when all groups are sorted by their number of tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**COUNT_BITS, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 200):
                tokens, _ = line_tokens(_lines(batch.column(0).slice(start, 200)).flatten())
                counts += np.bincount(tokens >> _REST_BITS, minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], names=["tokens", "n"])

    texts = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    counts = texts.mapInArrow(count, "tokens long, n long").groupBy("tokens").agg(F.sum("n").alias("n")).toPandas()
    ranks = np.zeros(2**COUNT_BITS, np.uint64)
    ranks[counts.sort_values(["n", "tokens"])["tokens"].to_numpy()] = np.arange(len(counts), dtype=np.uint64)
    return ranks


def _lines(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern(texts, "\n")


def _sketches(texts: pa.Array, ranks: np.ndarray, percent: int) -> pa.Array:
    """Each text's lines that have tokens, with a key for the token set and its rarest tokens."""
    lists = _lines(texts)
    starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    tokens, line = line_tokens(lists.flatten())
    tokens = ranks[tokens >> _REST_BITS] << _REST_BITS | tokens & _REST
    order = np.lexsort((tokens, line))
    tokens, line = tokens[order], line[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (line[1:] != line[:-1])
    tokens, line = tokens[new], line[new]
    first = np.flatnonzero(np.diff(line, prepend=-1))
    size = np.diff(first, append=len(line))
    numbers = line[first]
    place = np.arange(len(line)) - np.repeat(first, size)
    length = size - -(-size * percent // 100) + 1
    in_prefix = place < np.repeat(length, size)

    def key(seed: int) -> pa.Array:
        sums = np.add.reduceat(mixed(tokens + np.uint64(seed)), first) if len(first) else tokens
        return pa.array(sums.view(np.int64))

    # Bit i of the parity tells whether the set has an odd number of tokens that fall on i.
    bits = np.uint64(1) << (tokens & np.uint64(63))
    parity = np.bitwise_xor.reduceat(bits, first) if len(first) else bits
    text = np.searchsorted(starts, numbers, side="right") - 1
    rows = pa.StructArray.from_arrays(
        [pa.array((numbers - starts[text]).astype(np.int32)), key(1), key(2**40), pa.array(size.astype(np.int32)),
         pa.array(parity.view(np.int64)),
         pa.ListArray.from_arrays(np.append(0, np.cumsum(length)).astype(np.int32), pa.array(tokens[in_prefix].view(np.int64)))],
        names=LINES.elementType.names)
    return pa.ListArray.from_arrays(np.searchsorted(numbers, starts).astype(np.int32), rows)


def _may_match(pairs: DataFrame, percent: int) -> DataFrame:
    """Of the sets x and y that share a token, the earlier (a) and the later (b), where no filter excludes the pair."""
    enough = least_overlap("x.size", "y.size", percent)
    overlap = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    differing = F.bit_count(F.col("x.parity").bitwiseXOR(F.col("y.parity")))
    earlier = F.col("x.first") < F.col("y.first")
    return (pairs.where((F.col("x.set") != F.col("y.set")) & (overlap >= enough) & (differing <= F.col("x.size") + F.col("y.size") - 2 * enough))
            .select(F.when(earlier, F.col("x.set")).otherwise(F.col("y.set")).alias("a"),
                    F.when(earlier, F.col("y.set")).otherwise(F.col("x.set")).alias("b")).distinct())


def _near_repeats(lines: DataFrame, classes: DataFrame, texts: DataFrame, percent: int, tables: ShortLivedTables) -> DataFrame:
    """The ``set`` of each class that resembles a class with an earlier first line."""
    entries = lines.select("set", F.posexplode("prefix").alias("place", "token"))
    shared = tables.written(entries.groupBy("token").agg(F.min("set").alias("lowest"), F.max("set").alias("highest"))
                            .where("lowest < highest").select("token"), "shared")
    met = tables.written(entries.join(shared, "token").distinct(), "met")
    firsts = tables.written(classes.join(met.select("set").distinct(), "set", "left_semi").select("set", "first", "size", "parity"), "firsts")
    members = tables.written(met.join(firsts, "set").select("token", F.struct("first", "set", "size", "place", "parity").alias("x")), "members")

    wanted = firsts.groupBy("first.id", "first.version").agg(F.collect_list(F.struct("set", "first.at")).alias("wanted"))
    line_texts = tables.written(
        texts.join(wanted, texts["id"].eqNullSafe(wanted["id"]) & (texts["version"] == wanted["version"]))
        .select(F.split("text", "\n").alias("lines"), "wanted")
        .select(F.explode(F.transform("wanted", lambda w: F.struct(w["set"].alias("id"), F.get("lines", w["at"]).alias("text")))).alias("line"))
        .select("line.*").dropDuplicates(["id"]), "line_texts")

    earliest = tables.written(members.groupBy("token").agg(F.min("x").alias("y")), "earliest")
    to_earliest = _may_match(members.join(earliest, "token"), percent)
    repeats = tables.written(similar_pairs(to_earliest, line_texts, WIDTH, percent).select(F.col("b").alias("set")).distinct(), "repeats")

    still_open = members.join(repeats.select(F.col("set").alias("repeat")), F.col("x.set") == F.col("repeat"), "left_anti")
    others = members.withColumnRenamed("x", "y")

    def leaves_overlap(side: str) -> Column:
        """The only places at which a set can first meet one of its size or larger."""
        return F.col(f"{side}.size") - F.col(f"{side}.place") >= least_overlap(f"{side}.size", f"{side}.size", percent)

    with_larger = still_open.where(leaves_overlap("x")).join(others, "token").where("x.size <= y.size")
    with_smaller = still_open.join(others.where(leaves_overlap("y")), "token").where("x.size > y.size")
    pairs = _may_match(with_larger.union(with_smaller).where("x.first > y.first"), percent)
    return repeats.union(similar_pairs(pairs, line_texts, WIDTH, percent).select("b")).distinct()


def remove_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8,
                          removed: str | None = None) -> DataFrame:
    """``docs`` with their texts less every line that resembles an earlier one.

    Lines are earlier by id, then by a hash of the text where ids repeat, then by
    their place. Lines of fewer than five words go when an earlier line has the
    same words. Lines without words stay, and so do NULL and empty texts. Rows
    with the same id and the same text count as one document and lose the same
    lines. A text of which every line repeats becomes empty. ``removed`` names a column
    for the number of lines removed.
    """
    percent = round(100 * similarity)
    ranks = docs.sparkSession.sparkContext.broadcast(rarity_ranks(docs, text))
    texts = docs.select(F.col(f"`{id}`").alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("version"), F.col(f"`{text}`").alias("text"))
    sketches = annotate(texts, "text", "lines", LINES, lambda t: _sketches(t, ranks.value, percent), ["id", "version"])
    tables = ShortLivedTables(docs.sparkSession, "lines")
    lines = tables.written(sketches.select("id", "version", F.explode("lines").alias("line")).select("id", "version", "line.*"), "lines")
    classes = tables.written(lines.groupBy("set", "set_check", "size", "parity").agg(F.min(F.struct("id", "version", "at")).alias("first"), F.count("*").alias("n")), "classes")
    near = tables.written(_near_repeats(lines, classes, texts, percent, tables).withColumn("near", F.lit(True)), "near")

    settled = classes.join(near, "set", "left").where("n > 1 or near").select("set", "set_check", "first", "near")
    doomed = written(
        lines.join(settled, ["set", "set_check"]).where(F.col("near") | (F.struct("id", "version", "at") != F.col("first")))
        .groupBy("id", "version").agg(F.collect_set("at").alias("gone"))
        .select(F.struct("id", "version", "gone").alias("repeated lines")), "repeated")
    # The texts may be shuffled next, which takes as much room again as they do.
    tables.discard()
    found = F.col("`repeated lines`")
    joined = docs.join(doomed, F.col(f"`{id}`").eqNullSafe(found["id"]) & (F.xxhash64(F.col(f"`{text}`")) == found["version"]), "left")
    counted = [] if removed is None else [F.coalesce(F.size(found["gone"]), F.lit(0)).cast("long").alias(removed)]
    return joined.select(*[_without(F.col(f"`{c}`"), found["gone"]).alias(c) if c == text else F.col(f"`{c}`")
                           for c in docs.columns if c != removed], *counted)


def _without(text: Column, gone: Column) -> Column:
    """The text less the lines of these numbers."""
    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    return F.when(gone.isNull(), text).otherwise(F.transform(F.array(F.split(text, "\n")), rest)[0])
