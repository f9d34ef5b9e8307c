"""Quality rules whose cutoffs come from labelled documents with a guaranteed false-rejection rate.

Each rule rejects documents whose statistic lies above a cutoff. For every stratum (by default
the language) and rule, the cutoffs are tried from the loosest to the strictest. A cutoff is
certified while the exact binomial test on labelled good documents shows that it rejects at most
the rule's share of ``max_false_rejection``; testing stops at the first that fails, so the order
itself needs no correction, and a Bonferroni correction covers strata and rules. Among certified
cutoffs the one that best separates the labelled documents is used. Strata with too few labelled
documents get no cutoff and keep their documents.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitpath.llm.common import map_rows, saved

SYMBOLS = "#*$%&|<>"
STATISTICS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
_WORD = re.compile(r"[^\x20\x09-\x0D]")

#: Rule name -> candidate cutoffs, loosest first. A document fails a rule above its cutoff.
RULES: dict[str, list[float]] = {
    "symbols_per_word": [5, 3, 2, 1, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05],
    "duplicate_line_share": [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "repeated_word_share": [0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1],
    "mean_word_length": [40, 30, 20, 15, 12, 10, 9, 8, 7],
    "shortness_of_words": [1, 0.7, 0.5, 0.4, 0.33, 0.28, 0.25, 0.22],
}


def repeated_words(words: list) -> int:
    """Number of words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
    _, which, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    twice = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(twice)] |= twice
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple[int, int, int, int, int, int]:
    """The values of ``STATISTICS`` for one text; a null text counts as empty."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    spaces = len(raw) - sum(map(len, words))
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return (
        len(words),
        len(text) - spaces,
        sum(text.count(s) for s in SYMBOLS),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def document_statistics(docs: DataFrame, id_col: str, text_col: str, stratum: str | None) -> DataFrame:
    """One row per document: ``id``, ``stratum`` and the text statistics. Other columns are ignored."""
    kept = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum") if stratum else F.lit("").alias("stratum"),
        F.col(text_col).alias("text"),
    )

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group, text in rows:
            yield key, group, *text_statistics(text)

    return map_rows(kept, run, f"id {docs.schema[id_col].dataType.simpleString()}, stratum string, {STATISTICS}")


def rule_values() -> dict[str, Column]:
    """The statistic of each rule, from the columns of ``document_statistics``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "mean_word_length": F.col("word_chars") / words,
        "shortness_of_words": words / F.greatest(F.col("word_chars"), F.lit(1)),
    }


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for a binomial X with n trials of probability p."""
    if k >= n:
        return 1.0
    at = lambda i: math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
    return min(1.0, math.fsum(math.exp(at(i)) for i in range(k + 1)))


def fit_cutoffs(
    labelled: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05
) -> dict[str, dict[str, float]]:
    """Certified cutoffs by stratum and rule from ``document_statistics`` rows with a ``good`` column.

    Only counts by stratum, rule, candidate interval and label reach the driver.
    """
    intervals = [
        F.struct(F.lit(name).alias("rule"), sum((value <= F.lit(float(c))).cast("int") for c in RULES[name]).alias("passed"))
        for name, value in rule_values().items()
    ]
    counts: dict = defaultdict(lambda: np.zeros((2, max(map(len, RULES.values())) + 1), int))
    rows = labelled.where("good is not null").select("stratum", "good", F.inline(F.array(*intervals)))
    for r in rows.groupBy("stratum", "good", "rule", "passed").count().collect():
        counts[r.stratum, r.rule][int(r.good), r.passed] += r["count"]
    cutoffs: dict[str, dict[str, float]] = defaultdict(dict)
    for (stratum, rule), found in sorted(counts.items()):
        bad, good = found.sum(axis=1)
        best = 0.0
        for i, cutoff in enumerate(RULES[rule]):
            # "passed" counts the candidates from the loosest on that a document stays below
            lost, caught = int(found[1, : i + 1].sum()), int(found[0, : i + 1].sum())
            if not good or chance_of_at_most(lost, int(good), max_false_rejection / len(RULES)) > error / len(counts):
                break
            gain = caught / max(bad, 1) - lost / good
            if gain > best:
                best, cutoffs[stratum][rule] = gain, cutoff
    return dict(cutoffs)


def passes(cutoffs: dict[str, dict[str, float]]) -> Column:
    """True for ``document_statistics`` rows below every cutoff of their stratum."""
    values = rule_values()
    failed = F.lit(False)
    for stratum, rules in cutoffs.items():
        for rule, cutoff in rules.items():
            failed = failed | ((F.col("stratum") == stratum) & (values[rule] > cutoff))
    return ~failed


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum: str | None = "lang",
    label_col: str = "quality",
    max_false_rejection: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """Statistics of every document and ``passed``, the verdict of the certified rules.

    ``labels`` marks good documents with 1 and bad ones with 0; a document labelled both ways
    counts as bad, null ids and labels are ignored. Null texts count as empty; repeated rows each
    get a row; an empty table gives an empty result. Columns other than those named are ignored.
    """
    stats = saved(document_statistics(docs, id_col, text_col, stratum), "quality-rules")
    marks = labels.groupBy(F.col(id_col).alias("id")).agg((F.min(label_col) == 1).alias("good"))
    cutoffs = fit_cutoffs(stats.join(marks, "id"), max_false_rejection, error)
    return stats.withColumn("passed", passes(cutoffs)).withColumnRenamed("id", id_col)
