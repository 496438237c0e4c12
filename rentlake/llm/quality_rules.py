"""Quality rules applied as a short-circuit cascade.

Each rule rejects a text by measures such as its number of words. On a sample
the cascade learns how long each rule takes and what share it rejects, and puts
the rules in order of rejection per cost. A text is then tested only until the
first rule that rejects it. The order decides the cost, never which texts stay.

Everything is a column expression; no Python runs on the texts.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.scratch import written

SPACE = r"[ \t-\r]"  # space, and tab to carriage return
WORD = r"[^ \t-\r]+"
SYMBOL = r"[#*$%&|<>]"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(text: Column) -> Column:
    """How many words lie in a window of three words that the text has twice or more.

    Windows are told apart by 64-bit hashes, which differ for any two windows of a
    text but for a chance of about one in 10**10 even at a hundred thousand words.
    """
    def places(entries: Column) -> Column:
        same = F.filter(entries, lambda e, k: F.get(entries, k - 1)["hash"].eqNullSafe(e["hash"])
                        | F.get(entries, k + 1)["hash"].eqNullSafe(e["hash"]))
        covered = F.flatten(F.transform(same, lambda e: F.array(e["at"], e["at"] + 1, e["at"] + 2)))
        return F.size(F.array_distinct(covered))

    def count(hashes: Column) -> Column:
        entries = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_bound(entries, places))

    def windows(words: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
        return F.when(F.size(words) < 3, 0).otherwise(_bound(hashes, count))

    return _bound(F.array_remove(F.split(text, f"{SPACE}+"), ""), windows)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    return _bound(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


# What rules can ask about a text.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.regexp_count(text, F.lit(WORD)),
    "word_chars": lambda text: F.length(text) - F.regexp_count(text, F.lit(SPACE)),
    "n_symbols": lambda text: F.regexp_count(text, F.lit(SYMBOL)),
    "n_dup_lines": repeated_lines,
    "n_repeat_words": repeated_words,
    "n_lines": lambda text: F.regexp_count(text, F.lit(r"(?m)^.*[^ \t-\r].*$")),
    "n_capitals": lambda text: F.regexp_count(text, F.lit(r"\p{Lu}")),
}


@dataclass(frozen=True)
class Rule:
    """A name, and the condition on a text's measures under which it is rejected."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


RULES = [
    Rule("few_words", lambda m: m("n_words") < 50),
    Rule("repeated_words", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("capitals", lambda m: 2 * m("n_capitals") > m("word_chars")),
    Rule("repeated_lines", lambda m: 2 * m("n_dup_lines") > m("n_lines")),
    Rule("word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 25 * m("n_words"))),
]


def text_of(name: str) -> Column:
    """A text column with NULL as the empty text."""
    return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))


def measured(text: str) -> Callable[[str], Column]:
    """Measures computed from the text where a rule asks for them."""
    return lambda measure: MEASURES[measure](text_of(text))


def order_rules(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text", sample_rows: int = 500) -> list[Rule]:
    """The rules by falling rejection per cost, as measured on about ``sample_rows`` texts from all over the table."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = written(docs.select(text).sample(share, seed=1).repartition(1), "sample")

    def measure(condition: Column) -> tuple[float, float]:
        """The share of texts that meet the condition, and the seconds that testing them takes."""
        met = sample.agg(F.avg(F.coalesce(condition, F.lit(False)).cast("int")))
        rejected = met.first()[0] or 0  # compiles the expression, which isn't part of the rule's cost
        times = []
        for _ in range(2):
            began = time.perf_counter()
            met.first()
            times.append(time.perf_counter() - began)
        return rejected, min(times)

    _, reading = measure(F.length(text_of(text)) < 0)  # the job itself, without a rule
    worth = {}
    for rule in rules:
        rejected, seconds = measure(rule.rejects(measured(text)))
        worth[rule] = rejected / max(seconds - reading, 0.001)
    return sorted(rules, key=lambda rule: -worth[rule])


def rejected_by(rules: list[Rule], measure: Callable[[str], Column]) -> Column:
    """The name of the first rule that rejects a text, or NULL; later rules aren't evaluated."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.rejects(measure), rule.name)
    return verdict.otherwise(None)


def good_documents(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged. NULL and empty texts count as texts of no words."""
    return docs.where(rejected_by(order_rules(docs, rules, text), measured(text)).isNull())
