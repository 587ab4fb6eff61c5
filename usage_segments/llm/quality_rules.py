"""Quality rules whose cutoffs carry a guarantee.

Each rule rejects documents whose measure lies above a cutoff. Labelled good
documents act as a holdout: for every stratum, rule and cutoff of a fixed
grid, an exact binomial test asks whether the rule rejects more than its
share of the allowed false rejections. Only cutoffs that pass, after a
Bonferroni correction over all tests made, may be used, and the strictest of
those is. With probability ``1 - delta`` no stratum then loses more than
``max_false_rejection`` of its good documents to the rules together.

Edge cases: a null or empty text has all counts 0 and fails the base rule; a
null stratum is a stratum of its own; a stratum with too few labels to
certify any cutoff keeps everything that the base rules keep; without labels
only the base rules act. Repeated rows and unlabelled documents are measured
like all others, and other columns of the inputs are ignored.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_segments.llm.common import map_batches, read, saved

#: Cutoffs tried for each rule, from strict to lax.
RULES = {
    "symbols_per_word": (0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0),
    "repeated_words": (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5),
    "repeated_lines": (0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9),
    "word_length": (8.0, 9.0, 10.0, 12.0, 15.0, 20.0, 30.0),
}
MEASURES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "n_lines": "bigint",
}


def measure(text: str | None) -> tuple[int, ...]:
    """The counts of :data:`MEASURES` over one whole text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split on ASCII white space only
    n = len(words)
    if not n:
        return 0, 0, 0, 0, 0, 0
    continuation = len(raw) - len(text)
    word_chars = sum(map(len, words)) - continuation
    symbols = len(raw) - len(raw.translate(None, b"#*$%&|<>"))
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if n > 3:
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) < n - 2:
            counts, reached = Counter(windows), 0
            for i, window in enumerate(windows):
                if counts[window] > 1:
                    repeated += i + 3 - max(i, reached)
                    reached = i + 3
    return n, word_chars, symbols, len(lines) - len(set(lines)), repeated, len(lines)


def _measures():
    return lambda ids, texts, strata: (ids, strata, *zip(*map(measure, texts)))


def text_measures(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, ``stratum`` and the counts of every document."""
    columns = docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    return map_batches(columns, {"doc_id": "bigint", "stratum": "string", **MEASURES}, _measures)


def rates() -> dict[str, F.Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_words": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / lines,
        "word_length": F.col("word_chars") / words,
    }


def binomial_tail(x: int, n: int, p: float) -> float:
    """P(X <= x) of a binomial(n, p), or 1 where x is at least the mean."""
    if x >= n * p:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(x + 1) - math.lgamma(n - x + 1) + x * math.log(p) + (n - x) * math.log1p(-p))
    total, k = term, x
    while k > 0 and term > total * 1e-17:
        term *= k * (1 - p) / ((n - k + 1) * p)
        total, k = total + term, k - 1
    return min(1.0, total)


def certified_cutoffs(measures: DataFrame, good: DataFrame, max_false_rejection: float = 0.05, delta: float = 0.05) -> DataFrame:
    """One row per stratum with the strictest certified cutoff of each rule.

    ``good`` holds the ``doc_id`` of documents labelled good. A rule without
    a certified cutoff in a stratum has none (null) there.
    """
    tests = [(rule, cutoff, F.sum((rate > cutoff).cast("long"))) for rule, rate in rates().items() for cutoff in RULES[rule]]
    known = measures.join(good.select("doc_id").distinct(), "doc_id", "left_semi").where("n_words > 0")
    counted = known.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), *(x.alias(f"x{i}") for i, (_, _, x) in enumerate(tests)))
    counted = saved(counted, "rule-counts")  # one row per stratum
    share = max_false_rejection / len(RULES)
    level = delta / max(1, len(tests) * counted.count())

    def choose(batches):
        for rows in batches:
            out = {"stratum": rows["stratum"]}
            for rule in RULES:
                out[rule] = [
                    min(
                        (c for i, (r, c, _) in enumerate(grid) if r == rule and binomial_tail(int(row[f"x{i}"]), int(row["n"]), share) <= level),
                        default=None,
                    )
                    for _, row in rows.iterrows()
                ]
            yield pd.DataFrame(out).astype({rule: "float64" for rule in RULES})

    grid = [(rule, cutoff, None) for rule, cutoff, _ in tests]
    chosen = counted.mapInPandas(choose, "stratum string, " + ", ".join(f"{r} double" for r in RULES))
    return chosen.select("stratum", *(F.when(~F.isnan(r), F.col(r)).alias(f"{r}_cutoff") for r in RULES))


def filter_by_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **risk: float) -> DataFrame:
    """Counts, base verdict and final verdict of every document."""
    measures = saved(text_measures(docs, stratum), "text-measures")
    cutoffs = certified_cutoffs(measures, labels.where("quality = 1"), **risk)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rejected = F.lit(False)
    for rule, rate in rates().items():
        rejected = rejected | F.coalesce(rate > F.col(f"{rule}_cutoff"), F.lit(False))
    return measures.join(cutoffs, "stratum", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~rejected).alias("kept"),
        "stratum",
    )


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass quality rules that lose at most 5 % of the good ones per language?"""
    return filter_by_rules(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
