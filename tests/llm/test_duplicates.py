"""Near-duplicate documents, repeated lines and components against brute-force versions."""

from __future__ import annotations

import os
import random
import re

import pytest

from rentlake.llm.components import component_labels
from rentlake.llm.line_dedup import remove_repeated_lines
from rentlake.llm.near_duplicates import near_duplicates

DOCS = "doc_id long, text string, id string, version int, token string, bucket string, lines string, first string"
SPACE = re.compile("[ \t-\r]+")


def made_up_texts() -> list[tuple]:
    """Texts of random words with exact copies, edited copies and odd rows."""
    chance = random.Random(7)
    vocabulary = ["".join(chance.choices("abcdefgh", k=4)) for _ in range(300)]
    texts = ["\n".join(" ".join(chance.choices(vocabulary, k=chance.choice([2, 8, 30, 60]))) for _ in range(chance.randint(1, 5)))
             for _ in range(40)]
    for _ in range(80):
        words = chance.choice(texts).split(" ")
        for _ in range(chance.choice([0, 1, 2, 4])):
            words[chance.randrange(len(words))] = chance.choice(vocabulary)
        texts.append(" ".join(words))
    texts += ["", None, " \n\t ", "one", "One", "one two three", "\n\nUpper LOWER é ü ß\n", " ".join(vocabulary * 60), texts[0]]
    rows = [(i, text) for i, text in enumerate(texts)]
    rows += [(3, texts[3]), (4, texts[9]), (None, texts[0]), (None, None)]
    return [(*row, "x", 1, None, "", "y", "z") for row in rows]


def shingles(text: str | None, width: int) -> frozenset:
    words = [w for w in SPACE.split((text or "").translate({c: c + 32 for c in range(65, 91)})) if w]
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def similar(a: frozenset, b: frozenset) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_are_the_components_of_all_similar_pairs(spark, width):
    rows = [row for row in made_up_texts() if row[0] is not None]
    rows = list({row[0]: row for row in rows}.values())
    sets = {row[0]: shingles(row[1], width) for row in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[a] < component[b] and similar(sets[a], sets[b]):
                    component[b], changed = component[a], True
    found = near_duplicates(spark.createDataFrame(rows, DOCS), width=width).collect()
    assert sorted(tuple(r) for r in found) == sorted((i, len(s), component[i], component[i] == i) for i, s in sets.items())


def test_near_duplicates_of_odd_tables(spark):
    docs = spark.createDataFrame(made_up_texts(), DOCS)
    assert near_duplicates(docs).count() == docs.count()
    assert near_duplicates(docs.limit(0)).collect() == []
    assert all(r.kept for r in near_duplicates(docs.where("doc_id is null or text is null")).collect())


def test_a_line_goes_when_any_earlier_line_is_similar(spark):
    docs = spark.createDataFrame(made_up_texts(), DOCS)
    versions = docs.selectExpr("doc_id", "text", "xxhash64(text) version").distinct().where("text is not null").collect()
    lines = sorted((((-1 if r.doc_id is None else r.doc_id), r.version, at), shingles(line, 5))
                   for r in versions for at, line in enumerate(r.text.split("\n")))
    gone = {key for i, (key, line) in enumerate(lines) if any(similar(line, earlier) for _, earlier in lines[:i])}
    assert gone

    def rest(row):
        kept = [line for at, line in enumerate(row.text.split("\n"))
                if (-1 if row.doc_id is None else row.doc_id, row.version, at) not in gone]
        return (row.doc_id, "\n".join(kept), row.text.count("\n") + 1 - len(kept))

    found = remove_repeated_lines(docs, removed="n").select("doc_id", "text", "n").collect()
    assert len(found) == docs.count()
    assert {tuple(r) for r in found if r.text is not None} == {rest(r) for r in versions}


def test_repeats_of_short_lines_go_and_leave_nothing_of_a_copied_document(spark):
    text = "A Heading\n\nthis line has more than five words\nthe end"
    rows = [(1, text), (2, text), (3, "a  heading\nthe end of it\nend the\nA"), (4, "the\nend")]
    found = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: text, 2: "", 3: "the end of it\nend the\nA", 4: "the\nend"}


def test_removing_lines_keeps_columns_and_takes_empty_tables(spark):
    docs = spark.createDataFrame(made_up_texts(), DOCS)
    assert remove_repeated_lines(docs).columns == docs.columns
    assert remove_repeated_lines(docs.limit(0)).collect() == []
    assert {r.text for r in remove_repeated_lines(docs.where("text is null or text = ''")).collect()} == {None, ""}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(9, 9)]
    found = {r.id: r.component for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 260)}
    assert {i: c for i, c in found.items() if i != c} == expected


def test_lines_alike_but_for_one_word(spark):
    """Ten thousand variants of a short line, none similar enough, and of a long one, all of which repeat the first."""
    long = " ".join(f"w{i}" for i in range(30))
    rows = [(i, f"one two three four five six seven eight end{i}\n{long} end{i}") for i in range(10_000)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), removed="n")
    assert {(r.n, r["count"]) for r in found.groupBy("n").count().collect()} == {(0, 1), (1, 9_999)}


def test_tables_of_lines_are_gone_before_the_texts_are_joined(spark, scratch):
    folder = os.path.join(scratch, "checkpoints")

    def tables():
        return {name for name in os.listdir(folder) if name.startswith("rentlake-")} if os.path.isdir(folder) else set()

    before = tables()
    line = "one two three four five six seven"
    docs = spark.createDataFrame([(1, f"{line}\nfirst"), (2, f"{line}\nsecond")], "doc_id long, text string")
    rest = remove_repeated_lines(docs)
    assert [name.split("-")[1] for name in tables() - before] == ["repeated"]
    assert {tuple(r) for r in rest.collect()} == {(1, f"{line}\nfirst"), (2, "second")}
