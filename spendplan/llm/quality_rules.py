"""Learned decision lists that reject poor documents.

Sequential covering learns the list: a rule, a conjunction of thresholds on
text statistics, grows on two thirds of the labelled rows until it covers
poor documents only, is pruned on the rest, and joins the list if it is
precise; the rows that it covers leave, and the next rule is sought. The list
becomes an ordered Spark conditional expression, so anyone can read why a
document was rejected.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendplan.llm.shared import quoted

#: Labelled documents that a list is learned from, taken by a hash of their ids.
SAMPLE = 20_000
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks")


def statistics(text: str | None) -> tuple[int, ...]:
    """The columns of ``STATISTICS``. Words are split at ASCII white space, characters are code points.

    n_repeat_words counts the words in 3-word windows that occur more than
    once in the text, n_marks exclamation and question marks.
    """
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()  # bytes split at ASCII white space only
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        twice = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
        inside = np.zeros(len(words), bool)
        for shift in range(3):
            inside[shift:len(windows) + shift] |= twice
        repeated = int(inside.sum())
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, text.count("!") + text.count("?"))


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def text_statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([statistics(text) for text in texts], columns=list(STATISTICS), dtype="int64")


def features(stats: Column) -> dict[str, Column]:
    """What rules test, from the statistics struct: rates, so that long texts aren't judged by their length."""
    words = F.greatest(stats["n_words"], F.lit(1))
    return {
        "mean_word_chars": stats["word_chars"] / words,
        "symbols_per_word": stats["n_symbols"] / words,
        "marks_per_word": stats["n_marks"] / words,
        "dup_lines_per_word": stats["n_dup_lines"] / words,
        "repeated_share": stats["n_repeat_words"] / words,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        return (rows[self.feature].to_numpy() > self.threshold) == self.above

    def column(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.covers(rows) for c in rule], initial=True) & np.ones(len(rows), bool)


def grow(rows: pd.DataFrame, poor: np.ndarray, names: list[str], longest: int) -> Rule:
    """Add the condition with the highest information gain until only poor rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(rows), bool)
    while len(rule) < longest and (inside & ~poor).any():
        p, n = (inside & poor).sum(), inside.sum()
        best, gain = None, 1e-9
        for name in names:
            values = np.unique(rows[name].to_numpy()[inside])
            cuts = (values[1:] + values[:-1]) / 2
            for cut in cuts[np.unique(np.linspace(0, len(cuts) - 1, 48).astype(int))] if len(cuts) else ():
                for above in (True, False):
                    condition = Condition(name, above, float(cut))
                    covered = inside & condition.covers(rows)
                    hit = (covered & poor).sum()
                    if hit and (g := hit * (np.log2(hit / covered.sum()) - np.log2(p / n))) > gain:
                        best, gain = condition, g
        if best is None:
            break
        rule, inside = (*rule, best), inside & best.covers(rows)
    return rule


def worth(rule: Rule, rows: pd.DataFrame, poor: np.ndarray) -> float:
    covered = covers(rule, rows)
    return float((2 * (covered & poor).sum() - covered.sum()) / max(covered.sum(), 1))


def learn_rules(rows: pd.DataFrame, poor: np.ndarray, precision: float = 0.95, support: int = 8, longest: int = 3) -> list[Rule]:
    """Ordered rules that each cover at least ``support`` poor rows with the given precision; none without both kinds of rows."""
    names, rules = list(rows.columns), []
    while poor.any():
        held_out = np.arange(len(rows)) % 3 == 2
        rule = grow(rows[~held_out], poor[~held_out], names, longest)
        while len(rule) > 1 and worth(rule[:-1], rows[held_out], poor[held_out]) >= worth(rule, rows[held_out], poor[held_out]):
            rule = rule[:-1]
        covered = covers(rule, rows)
        hits = (covered & poor).sum()
        if not rule or hits < support or hits < precision * covered.sum():
            break
        rules.append(rule)
        rows, poor = rows[~covered], poor[~covered]
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[Rule]:
    """Learn from the documents of at most ``sample`` labels (doc_id, quality: 0 poor, 1 good; null is ignored).

    An id labelled both ways counts as poor; of rows that share an id, one is used.
    """
    chosen = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample)
    measured = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", text_statistics("text").alias("stats"))
    one = measured.groupBy("doc_id").agg(F.max(F.struct("stats", "quality")).alias("row"))
    rows = one.orderBy("doc_id").select("row.quality", *[v.alias(k) for k, v in features(F.col("row.stats")).items()]).toPandas()
    return learn_rules(rows.drop(columns="quality"), rows["quality"].to_numpy() == 0)


def rejected_by(stats: Column, rules: list[Rule]) -> Column:
    """Number of the first rule that a document meets, from 1; null if it meets none."""
    values, verdict = features(stats), F
    for number, rule in enumerate(rules, 1):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.column(values)
        verdict = verdict.when(met, F.lit(number))
    return verdict if rules else F.lit(None).cast("int")


def base_failed(stats: Column) -> Column:
    """Too short, or mostly repeated phrases."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, its statistics, ``base_failed``, ``kept`` and the number of the ``rule`` that rejects it.

    ``docs``: doc_id, text. A null text has no words and fails. Repeated rows are judged each.
    """
    stats = F.col("stats")
    rule = rejected_by(stats, fit_rules(docs, labels))
    return docs.select("doc_id", text_statistics("text").alias("stats")).select(
        "doc_id", *[stats[n].alias(n) for n in STATISTICS[:5]], base_failed(stats).alias("base_failed"),
        (~base_failed(stats) & rule.isNull()).alias("kept"), rule.alias("rule"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the base rules or the learned list reject; columns are kept."""
    rule = rejected_by(F.col("stats"), fit_rules(docs, labels))
    rows = docs.select(F.struct(*map(quoted, docs.columns)).alias("doc"), text_statistics("text").alias("stats"))
    return rows.where(~base_failed(F.col("stats")) & rule.isNull()).select("doc.*")
