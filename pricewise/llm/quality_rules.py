"""Quality rules: text statistics, and an ordered list of threshold rules learned from labels.

Statistics and verdicts are Spark expressions. Rules are learned by sequential
covering: each conjunction of thresholds is grown on two thirds of the
labelled rows to separate poor texts from good ones, pruned on the last third,
and kept while it stays precise; the rows it covers then leave the table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.words import SPACES

#: What rules compare with thresholds: shares of a text's words or characters, so length alone decides little.
FEATURES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "marks_per_word": "try_divide(n_marks, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "word_length": "try_divide(word_chars, n_words)",
    "repeated_line_share": "try_divide(n_dup_lines, n_lines)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
}
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, not once per element of a lambda that mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column, width: int = 5) -> Column:
    """Words that lie in a window of ``width`` words found at least twice."""

    def covered(keys: Column) -> Column:
        places = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def spread(at: Column) -> Column:
            twice = F.filter(
                F.transform(at, lambda x, j: F.when(
                    (F.get(at, j - 1)["k"] == x["k"]) | (F.get(at, j + 1)["k"] == x["k"]), x["i"])),
                lambda i: i.isNotNull())
            return _bind(F.array_sort(twice), lambda p: F.aggregate(
                F.transform(p, lambda x, j: F.least(F.coalesce(F.get(p, j + 1) - x, F.lit(width)), F.lit(width))),
                F.lit(0), lambda total, x: total + x))

        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(_bind(places, spread))

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (width - 1))
        return _bind(F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, width))), covered)

    return F.when(F.size(words) <= width, 0).otherwise(_bind(F.transform(words, lambda w: F.xxhash64(w)), windows))


def text_statistics(text: Column) -> Column:
    """A struct of the counts that rules use. A null text counts as empty: every count is 0."""
    text = F.coalesce(text, F.lit(""))
    pieces = lambda pattern: (F.size(F.split(text, pattern)) - 1).cast("bigint")

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            pieces(r"[#*$%&|<>]").alias("n_symbols"),
            pieces(r"[!?]").alias("n_marks"),
            pieces(r"\p{Lu}").alias("n_capitals"),
            _bind(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda lines: F.struct(
                F.size(lines).cast("bigint").alias("n"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("dup"))).alias("lines"),
            _repeated_words(words).cast("bigint").alias("n_repeat_words"),
        )

    return _bind(F.filter(F.split(text, SPACES), lambda w: w != ""), counts)


def with_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the text statistics, as columns of their own."""
    counted = docs.select(*keep, text_statistics(F.col("text")).alias("_s"))
    names = ("n_words", "word_chars", "n_symbols", "n_marks", "n_capitals", "n_repeat_words")
    return counted.select(*keep, *(F.col(f"_s.{n}").alias(n) for n in names),
                          F.col("_s.lines.n").alias("n_lines"), F.col("_s.lines.dup").alias("n_dup_lines"))


def base_failed() -> Column:
    """Too short, or more than a fifth of the words lie in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Test:
    feature: str
    above: bool
    threshold: float

    def mask(self, values: dict[str, np.ndarray]) -> np.ndarray:
        x = values[self.feature]
        return x > self.threshold if self.above else x <= self.threshold

    def column(self) -> Column:
        x = F.expr(FEATURES[self.feature])
        return x > self.threshold if self.above else x <= self.threshold


Rule = tuple[Test, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    mask = np.ones(n, dtype=bool)
    for test in rule:
        mask &= test.mask(values)
    return mask


def _grow(values: dict[str, np.ndarray], poor: np.ndarray, longest: int, cuts: int) -> Rule:
    """Add the test with the largest information gain until only poor texts are covered."""
    rule, inside = (), np.ones(len(poor), dtype=bool)
    while len(rule) < longest and (~poor & inside).any() and (poor & inside).any():
        p0, n0 = (poor & inside).sum(), inside.sum()
        best, gained, mask = None, 1e-9, None
        for feature, x in values.items():
            points = np.unique(np.quantile(x[inside], np.linspace(0, 1, cuts + 2)[:-1]))
            for threshold in points:
                for above in (True, False):
                    m = inside & Test(feature, above, float(threshold)).mask(values)
                    p, n = (poor & m).sum(), m.sum()
                    gain = p * (np.log2(p / n) - np.log2(p0 / n0)) if p else 0
                    if gain > gained:
                        best, gained, mask = Test(feature, above, float(threshold)), gain, m
        if best is None:
            break
        rule, inside = (*rule, best), mask
    return rule


def learn_rules(rows: list[tuple], most_rules: int = 12, longest: int = 4, precision: float = 0.95,
                least: int = 3, cuts: int = 48) -> list[Rule]:
    """Rules that recognise poor texts, from rows of (label, fold 0 to 2, one value per feature).

    Label 1 is good and 0 poor. Without rows of both kinds there is nothing to learn and the list is empty.
    """
    if not rows:
        return []
    table = np.nan_to_num(np.array(rows, dtype=float))
    poor, pruning = table[:, 0] == 0, table[:, 1] == 2
    values = {name: table[:, 2 + i] for i, name in enumerate(FEATURES)}
    rules: list[Rule] = []
    left = np.ones(len(table), dtype=bool)
    while len(rules) < most_rules:
        grow, prune = left & ~pruning, left & pruning
        if not (poor & grow).any() or not (~poor & grow).any():
            break
        rule = _grow({k: v[grow] for k, v in values.items()}, poor[grow], longest, cuts)

        def worth(candidate: Rule) -> float:
            m = _covered(candidate, values, len(table)) & prune
            return ((poor & m).sum() - (~poor & m).sum()) / max(m.sum(), 1)

        if not rule:
            break
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=worth)
        covered = _covered(rule, values, len(table)) & left
        if (poor & covered).sum() < max(least, precision * covered.sum()):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def is_poor(rules: list[Rule]) -> Column:
    """The ordered conditional expression of ``rules``: true at the first rule that holds, else false."""
    verdict = None
    for rule in rules:
        holds = F.lit(True)
        for test in rule:
            holds = holds & test.column()
        verdict = F.when(holds, True) if verdict is None else verdict.when(holds, True)
    return F.lit(False) if verdict is None else verdict.otherwise(False)


def fit_rules(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> list[Rule]:
    """Learn rules from at most ``sample`` labelled documents, chosen by a hash of doc_id."""
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # The base test is applied to the collected rows: as a filter it would move before the join, to all documents.
    rows = with_statistics(docs.join(F.broadcast(chosen), "doc_id"), "doc_id", "_label").select(
        base_failed(), "_label", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(3)), *map(F.expr, FEATURES.values()))
    return learn_rules(sorted(tuple(r)[1:] for r in rows.collect() if not r[0]))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """doc_id, the statistics, base_failed and kept for every row of ``docs``.

    Null and empty texts have no words and fail; repeated rows are judged
    alike; other columns of ``docs`` are neither read nor returned.
    """
    judged = with_statistics(docs, "doc_id").withColumn("base_failed", base_failed())
    kept = F.when(F.col("base_failed"), False).otherwise(~is_poor(rules))
    return judged.withColumn("kept", kept).select("doc_id", *STATISTICS, "base_failed", "kept")


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are."""
    marked = with_statistics(docs.select("text", F.struct("*").alias("_row")), "_row")
    return marked.filter(~base_failed()).filter(~is_poor(rules)).select("_row.*")
