"""Quality rules for text, kept as a ledger of failure bits.

Every rule is evaluated once for each document.  The ledger stores what was
measured and one failure bit for each rule; policies are sets of rules with a
version, so a policy can be applied, changed or taken apart without reading the
texts again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylepulse.llm.tables import free_name

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper_words")

#: name -> (bit, when a document fails, from the measures)
RULES: dict[str, tuple[int, Callable[[Callable[[str], Column]], Column]]] = {
    "too_short": (0, lambda m: m("n_words") < 50),
    "repeats_itself": (1, lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
    "symbols": (2, lambda m: 100 * m("n_symbols") > 30 * m("n_words")),
    "capitals": (3, lambda m: 100 * m("n_upper_words") > 40 * m("n_words")),
    "repeated_lines": (4, lambda m: 100 * m("n_dup_lines") > 50 * m("n_lines")),
    "word_length": (5, lambda m: (m("word_chars") > 20 * m("n_words")) | (m("word_chars") < 2 * m("n_words"))),
}

#: Versioned policies: the rules that reject a document. A published version never changes.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("too_short", "repeats_itself"),
    "web-1": ("too_short", "repeats_itself", "symbols", "capitals", "repeated_lines", "word_length"),
}


def policy_mask(policy: str) -> int:
    """The failure bits that reject a document under a policy."""
    return sum(1 << RULES[rule][0] for rule in POLICIES[policy])


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``.

    Words are parted by ASCII white space; lines by line breaks, and only lines
    with a word count.  A missing text measures as an empty one.
    """
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, "#*$%&|<>"))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return (
        len(words),
        len(text) - blanks,
        symbols,
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        sum(map(bytes.isupper, words)),
    )


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    found, total, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def _measures(text_col: str) -> Column:
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame(list(map(measure_text, batch)), columns=list(MEASURES))

    return F.pandas_udf(measure, ", ".join(f"{m} long" for m in MEASURES))(F.col(text_col))


def _failure_bits(measures: str) -> Column:
    def of(name: str) -> Column:
        return F.col(f"`{measures}`.{name}")

    bits = [F.when(fails(of), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in RULES.values()]
    return sum(bits[1:], bits[0]).cast("long")


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its id, its measures and ``failures``, the bits of the rules that it fails.

    Repeated rows stay, other columns are left out, and an empty table gives an
    empty ledger.
    """
    measured = docs.select(F.col(id_col), _measures(text_col).alias("_m"))
    return measured.select(id_col, "_m.*", _failure_bits("_m").alias("failures"))


def rejected_by(failures: Column, policy: str) -> Column:
    """Whether a policy rejects a document with these failure bits."""
    return failures.bitwiseAND(F.lit(policy_mask(policy))) != 0


def keep_good(docs: DataFrame, policy: str = "web-1", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that a policy accepts, with their columns as they are."""
    name = free_name(docs, "_measures")
    measured = docs.withColumn(name, _measures(text_col))
    return measured.filter(~rejected_by(_failure_bits(name), policy)).drop(name)


def ablate_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: documents that fail it, and those that only it rejects.

    Counts are taken over the distinct bit patterns, so the report reads one
    number from each document.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES[r][0]).cast("long").alias("bit")) for r in POLICIES[policy]])
    by_rule = patterns.select("bits", "count", F.inline(rules))
    return by_rule.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only_this_rule"),
    )
