"""Document quality with evidence from the site, by hierarchical empirical Bayes.

A logistic classifier judges each document by its text measures. Sites form
a hierarchy (by default source, then language within source): a site's
quality is the mean evidence of its documents, shrunk towards the level above
by as much as sites differ less than chance would have it. Sparse sites thus
take their parent's quality, large ones keep their own. The odds of a document
are its own evidence times how much better or worse its site is than the
corpus.

The classifier learns from at most ``max_documents`` labelled documents in a
seeded order; the site statistics cover all documents.

Edge cases: null site values form a site of their own; a null or empty text is
judged by its zero counts; without labels of both classes the evidence is the
same for all documents; repeated rows are judged one by one and count as often
as they occur.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_segments.llm.common import held_out, map_batches, read, saved
from usage_segments.llm.quality_rules import MEASURES, measure, rates

#: Evidence is kept away from certainty by this much.
FLOOR = 0.01


def _measures():
    return lambda ids, texts, *site: (ids, *site, *zip(*map(measure, texts)))


def inputs() -> list[Column]:
    """What the classifier sees of a document."""
    out = [F.least(rate, F.lit(20.0)) for rate in rates().values()]
    return [*out, F.log1p("n_words"), (F.col("n_words") < 50).cast("double")]


def fit(rows: np.ndarray, good: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with standardised inputs; returns raw-scale weights and intercept."""
    if not len(good) or good.min() == good.max():
        return np.zeros(rows.shape[1] if rows.ndim == 2 else len(inputs())), 0.0
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-9
    x = np.column_stack([(rows - mean) / spread, np.ones(len(rows))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        w -= 1.0 * (x.T @ (1 / (1 + np.exp(-(x @ w))) - good) / len(good) + 1e-3 * w)
    return w[:-1] / spread, float(w[-1] - (w[:-1] * mean / spread).sum())


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_posteriors(evidence: DataFrame, levels: list[str]) -> tuple[DataFrame, float]:
    """Shrunk quality of every site of the lowest level, and that of the corpus.

    At each level the prior weight (in documents) follows from the method of
    moments: how much sites vary beyond what their sizes explain.
    """
    sums = saved(evidence.groupBy(*levels).agg(F.sum("evidence").alias("s"), F.count(F.lit(1)).alias("n")), "site-sums")
    total = sums.agg(F.sum("s"), F.sum("n")).first()
    overall = total[0] / total[1] if total[1] else 0.5
    above = None
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        here = sums.groupBy(*path).agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        here = here.withColumn("prior", F.lit(overall)) if above is None else here.join(above, path[:-1])
        gap = F.pow(F.col("s") / F.col("n") - F.col("prior"), 2) * F.col("n")
        chance = F.col("prior") * (1 - F.col("prior"))
        moments = here.agg(F.sum(gap), F.sum(chance), F.sum("n")).first()
        between = max(0.0, ((moments[0] or 0) - (moments[1] or 0)) / (moments[2] or 1))
        weight = min(1e6, max(1.0, overall * (1 - overall) / between - 1)) if between > 0 else 1e6
        shrunk = (F.col("s") + weight * F.col("prior")) / (F.col("n") + weight)
        above = here.select(*path, shrunk.alias("prior"))
    return above.withColumnRenamed("prior", "site_quality"), overall


def judge(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = ("source", "lang"), max_documents: int = 20_000) -> DataFrame:
    """``quality`` (0 to 1) and verdict of every document, with its site's quality."""
    sites = [f"site{i}" for i in range(len(levels))]
    columns = docs.select("doc_id", "text", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(s) for c, s in zip(levels, sites)))
    fields = {"doc_id": "bigint", **{s: "string" for s in sites}, **MEASURES}
    measures = saved(map_batches(columns, fields, _measures), "site-measures")

    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("good")).where(~held_out("doc_id"))
    sample = measures.join(known, "doc_id").orderBy(F.xxhash64(F.lit(9), "doc_id"), "doc_id").limit(max_documents)
    rows = np.array(sample.select(*(c.cast("double") for c in inputs()), F.col("good").cast("double")).collect(), float)
    weights, intercept = fit(rows[:, :-1], rows[:, -1]) if len(rows) else fit(np.empty(0), np.empty(0))

    odds = F.lit(intercept)
    for c, w in zip(inputs(), weights):
        odds = odds + c * float(w)
    evidence = measures.select("doc_id", *sites, F.greatest(F.lit(FLOOR), F.least(F.lit(1 - FLOOR), 1 / (1 + F.exp(-odds)))).alias("evidence"))
    posteriors, overall = site_posteriors(evidence, sites)
    overall = min(1 - FLOOR, max(FLOOR, overall))
    combined = log_odds(F.col("evidence")) + log_odds(F.col("site_quality")) - log_odds(F.lit(overall))
    judged = evidence.join(posteriors, sites).withColumn("quality", 1 / (1 + F.exp(-combined)))
    return judged.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"), "evidence", "site_quality")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How good is each document, given its text and its site?"""
    return judge(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
