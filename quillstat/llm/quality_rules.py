"""Document quality by a learned decision list.

Counts per document are column expressions. A decision list is learned from labelled
documents by sequential covering: a rule grows as a conjunction of thresholds that
raises the share of rejected documents among those it covers, is pruned on held-out
documents, and takes what it covers out before the next rule is grown. The list becomes
one ordered CASE expression, so every document is judged inside Spark's own plan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.llm.text_columns import bind, filled_lines, windows, words

REPEAT_WORDS = 8
#: Labelled documents that a list is learned from at most, and thresholds tried per measure.
LABELLED_ROWS = 20_000
THRESHOLDS = 24
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _share(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda c: c[part] / F.greatest(c[whole], F.lit(1))


#: Measures that rules may test, from the counts of one document.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda c: c["n_words"].cast("double"),
    "word_length": _share("word_chars", "n_words"),
    "symbol_share": _share("n_symbols", "word_chars"),
    "mark_share": _share("n_marks", "word_chars"),
    "capital_share": _share("n_capitals", "word_chars"),
    "twin_share": _share("n_twins", "n_words"),
    "dup_line_share": _share("n_dup_lines", "n_lines"),
    "repeat_share": _share("n_repeat_words", "n_words"),
}


def _repeated_words(tokens: Column) -> Column:
    """Words inside a window of REPEAT_WORDS words that the text holds twice or more."""
    def covered(at: Column) -> Column:  # sorted starts of the repeated windows
        steps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(REPEAT_WORDS)), F.lit(REPEAT_WORDS)))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def starts(ordered: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(ordered, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(ordered, i + 1)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, twin), lambda x: x["i"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bind(bind(ordered, starts), covered))

    return bind(windows(tokens, REPEAT_WORDS), count)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that quality is judged by, in a struct column `counts`.

    n_words, word_chars (code points in words), n_twins (words equal to the one before), n_symbols (# * $ % & | < >), n_marks (! ?),
    n_capitals, n_lines (lines with a word), n_dup_lines (of those, equal to an earlier one)
    and n_repeat_words. All are 0 for a null, empty or blank text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        F.size(F.filter(w, lambda x, i: F.coalesce(F.get(w, i - 1) == x, F.lit(False)))).cast("long").alias("n_twins"),
                        _repeated_words(w).cast("long").alias("n_repeat_words"))

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    w, lines = bind(words(text), of_words), bind(filled_lines(text), of_lines)
    return docs.withColumn("counts", bind(F.struct(w.alias("w"), lines.alias("l")), lambda x: F.struct(
        x["w"]["n_words"].alias("n_words"), x["w"]["word_chars"].alias("word_chars"), x["w"]["n_twins"].alias("n_twins"), count(r"[#*$%&|<>]").alias("n_symbols"),
        count("[!?]").alias("n_marks"), count("[A-Z]").alias("n_capitals"), x["l"]["n_lines"].alias("n_lines"),
        x["l"]["n_dup_lines"].alias("n_dup_lines"), x["w"]["n_repeat_words"].alias("n_repeat_words"))))


@dataclass(frozen=True)
class Rule:
    """Reject a document when every (measure, above, threshold) holds."""

    tests: tuple[tuple[str, bool, float], ...]

    def covers(self, x: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(x.values()))), dtype=bool)
        for name, above, t in self.tests:
            out &= x[name] > t if above else x[name] <= t
        return out

    def column(self, counts: Column) -> Column:
        values = [(MEASURES[name](counts), above, t) for name, above, t in self.tests]
        return reduce(and_, [v > t if above else v <= t for v, above, t in values], F.lit(True))


#: Bad documents that a rule must catch to make up for one good document lost.
GOOD_WEIGHT = 40


def _score(covered: np.ndarray, bad: np.ndarray) -> float:
    return float((covered & bad).sum() - GOOD_WEIGHT * (covered & ~bad).sum())


def _grow(first: str, x: dict[str, np.ndarray], cuts: dict[str, np.ndarray], rows: np.ndarray, bad: np.ndarray, max_tests: int) -> Rule:
    """Add the test with the largest information gain until only bad documents are covered; the first one is on `first`."""
    rule = Rule(())
    while len(rule.tests) < max_tests:
        inside = rows & rule.covers(x)
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        if not p or not n:
            break
        best, found = 1e-9, None
        for name in cuts if rule.tests else [first]:
            for t in cuts[name]:
                above = x[name] > t
                for up in (True, False):
                    now = inside & (above if up else ~above)
                    q, m = (now & bad).sum(), (now & ~bad).sum()
                    if q and (gain := q * (np.log2(q / (q + m)) - np.log2(p / (p + n)))) > best:
                        best, found = gain, (name, up, float(t))
        if not found:
            break
        rule = Rule((*rule.tests, found))
    return rule


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12, max_tests: int = 4) -> list[Rule]:
    """Sequential covering over measures `x` of labelled documents; `bad` marks those to reject."""
    if not len(bad):
        return []
    held = np.arange(len(bad)) % 3 == 0
    left = np.ones(len(bad), dtype=bool)
    cuts = {k: np.unique(np.quantile(v, np.linspace(0, 1, THRESHOLDS + 1)[:-1])) for k, v in x.items()}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        grown = [_grow(name, x, cuts, left & ~held, bad, max_tests) for name in cuts]
        pruned = {Rule(r.tests[:i]) for r in grown for i in range(1, len(r.tests) + 1)}
        scores = {r: (_score(left & held & r.covers(x), bad), _score(left & r.covers(x), bad), -len(r.tests), r.tests) for r in pruned}
        best = max(scores, key=scores.get, default=None)
        if best is None or min(scores[best][:2]) <= 0:
            break
        rules.append(best)
        left &= ~best.covers(x)
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[Rule]:
    """Learn a list from `labels` (id, quality: 1 good, 0 bad).

    At most LABELLED_ROWS labelled documents are used, picked by a hash of their id, so
    the choice doesn't depend on how the tables are split. Rows without id or label are
    left out; without any labelled document the list is empty.
    """
    picked = (labels.select(F.col(id_col).alias("id"), F.col("quality").alias("quality")).dropna().dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(LABELLED_ROWS))
    rows = (text_counts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id"))
            .select("id", "quality", *[measure(F.col("counts")).alias(f"m_{k}") for k, measure in MEASURES.items()])
            .collect())
    rows.sort(key=lambda r: r["id"])
    x = {k: np.array([r["m_" + k] for r in rows], dtype=float) for k in MEASURES}
    return learn_rules(x, np.array([r["quality"] == 0 for r in rows], dtype=bool))


def judge_quality(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """Add `counts`, `base_failed`, `rule` and `kept` to every row of `docs`.

    base_failed: fewer than MIN_WORDS words, or more than MAX_REPEAT_PERCENT percent of
    the words lie in repeated windows. `rule` is the position of the first rule of the list
    that rejects the document, null if none does. Rows are judged one by one,
    so repeated rows get equal results; columns of these names are replaced.
    """
    c = F.col("counts")
    base = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])
    rejecting = F.coalesce(*[F.when(rule.column(c), i) for i, rule in enumerate(rules)], F.lit(None).cast("int"))
    return (text_counts(docs, text_col).withColumn("base_failed", base).withColumn("rule", rejecting)
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
