"""Quality rules as a bitmask ledger.

Every document is measured once and every rule is evaluated once; the ledger
keeps the measurements and one failure bit per rule.  A policy is a named set
of rules, so changing a policy, comparing two of them or asking what a rule
costs reads the ledger and never the texts again.

Everything runs inside the JVM, one document at a time: no shuffle, and the
windows of a document never leave its row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than space and the five ASCII controls from tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"

#: Words in the windows whose repetition is measured; their hashes are built by doubling.
WINDOW = 8

#: Rule name -> condition on the measurements under which a document fails it. The position gives the rule's bit; add new rules at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 100 * m["n_symbols"] > 5 * m["word_chars"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "capitals": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "unbroken_text": lambda m: m["word_chars"] > 200 * m["n_words"],
}

#: Policy version -> the rules that reject a document.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_windows"),
    2: tuple(RULES),
}


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in rules)


def split_words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL, empty and blank texts."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed != "", F.split(trimmed, BLANK_RUN)).otherwise(F.array().cast("array<string>"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it inside lambdas."""
    return F.transform(F.array(value), use)[0]


def _words_in_repeated_windows(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more.

    Windows are sorted by (hash, position) so that equal ones stand side by
    side; the positions of those with an equal neighbour are then walked in
    order, each adding the words that the window before it did not cover.
    """

    def repeated_at(placed: Column) -> Column:
        twin = F.filter(
            placed,
            lambda w, i: (w["h"] == F.get(placed, i - 1)["h"]) | (w["h"] == F.get(placed, i + 1)["h"]),
        )
        return F.array_sort(F.transform(twin, lambda w: w["at"]))

    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("words"))
    return F.aggregate(
        _let(placed, repeated_at),
        start,
        lambda s, at: F.struct(at.alias("last"), (s["words"] + F.least(F.lit(WINDOW), at - s["last"])).alias("words")),
        lambda s: s["words"],
    )


def _with_later(values: Column, span: int) -> Column:
    """Each element hashed together with the one ``span`` places on."""
    return F.transform(values, lambda own, i: F.xxhash64(own, F.get(values, i + span)))


def _window_hashes(words: Column) -> Column:
    """The hash of every window, from the hashes of its halves: 1, 2 and 4 words on."""
    hashes = _let(words, lambda w: _let(_with_later(w, 1), lambda h: _let(_with_later(h, 2), lambda h: _with_later(h, 4))))
    return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def measurements(text: Column) -> Column:
    """A struct of the measurements of a text; NULL counts as empty.

    ``n_repeat_words`` counts the words inside ``WINDOW``-word windows that
    occur at least twice in the same text, first occurrences included.
    Windows are compared by 64-bit hash within their own text.
    """
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    of_lines = _let(
        lines,
        lambda own: F.struct(
            F.size(own).alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).alias("n_dup_lines")
        ),
    )
    repeated = lambda windows: F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), _words_in_repeated_windows(windows)
    ).otherwise(0)
    of_words = _let(
        split_words(body),
        lambda words: F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            _let(_window_hashes(words), repeated).alias("n_repeat_words"),
        ),
    )
    return _let(
        F.struct(of_words.alias("words"), of_lines.alias("lines")),
        lambda m: F.struct(
            m["words"]["n_words"].cast("bigint").alias("n_words"),
            m["words"]["word_chars"].cast("bigint").alias("word_chars"),
            F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
            m["lines"]["n_dup_lines"].cast("bigint").alias("n_dup_lines"),
            m["words"]["n_repeat_words"].cast("bigint").alias("n_repeat_words"),
            m["lines"]["n_lines"].cast("bigint").alias("n_lines"),
            F.length(F.regexp_replace(body, r"\P{Lu}+", "")).cast("bigint").alias("n_capitals"),
        ),
    )


def ledger_entry(text: Column) -> Column:
    """A struct of ``measures`` and ``failed``: bit i is set if the text fails rule i of ``RULES``.

    It depends on the text alone: repeated rows get equal entries, and the
    names of a table's other columns do not matter.
    """

    def entry(m: Column) -> Column:
        bits = [F.when(rule(m), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
        return F.struct(m.alias("measures"), reduce(lambda a, b: a.bitwiseOR(b), bits).cast("bigint").alias("failed"))

    return _let(measurements(text), entry)


def passes(failed: Column, policy: int) -> Column:
    """Whether failure bits pass the policy of that version."""
    return failed.bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: int) -> DataFrame:
    """What each rule of a policy does to a ledger with the column ``failed``: ``rule``, ``rejected`` (documents failing it), ``rejected_alone`` (kept without it).

    The ledger is first reduced to one row per combination of failures, of
    which there are at most two to the number of rules.
    """
    mask = policy_mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("docs"))
    rules = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(policy_mask((name,))).cast("bigint").alias("bit"))
        for name in POLICIES[policy]
    ])
    return (
        patterns.select("bits", "docs", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("docs")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("docs")).otherwise(0)).alias("rejected_alone"),
        )
    )
