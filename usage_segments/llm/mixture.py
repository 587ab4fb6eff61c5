"""Mixing sources to target weights by hierarchical budgeting.

Documents form a tree: domain, language, source. A token budget runs down
the tree in proportion to the weights. What a node can't use, because even
``max_epochs`` passes over its documents hold fewer tokens, goes to its
siblings first; only when all of them are full has the parent asked for less,
and the parent's siblings take the rest. Each leaf then reads its documents
in a seeded random order: whole passes first, then the prefix of one more
pass that reaches its budget.

Only DataFrame functions are used. No task holds a leaf's documents in order:
counts per slice of the random order show which slice the budget ends in, and
only that slice is sorted. Documents themselves are never shuffled by leaf.

Edge cases: null domain, language or source is a branch of its own; a text
without words has no tokens and is never selected; rows that share a
``doc_id`` and source are ordered together and all taken or all left; a
weight of 0 leaves a branch out; further columns of any name pass through; an
empty table gives an empty selection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usage_segments.llm.common import read, saved

LEVELS = ("domain", "language", "source_name")
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
DOMAIN_WEIGHTS = {"long-form": 0.6, "short-form": 0.4}
#: Weight of a value that no table of weights names.
OTHER_WEIGHT = 0.05
#: Slices of the random order; a leaf's last slice holds 1/65536 of its documents.
SLICES = 65536


def _weight(level: str, weights: dict[str, float] | None) -> Column:
    """Column of the weight of a node among its siblings; without a table of weights all are equal."""
    if not weights:
        return F.lit(1.0)
    out = F.lit(OTHER_WEIGHT)
    for value, weight in weights.items():
        out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
    return out


def share_out(nodes: DataFrame, parent: list[str], budget: Column) -> DataFrame:
    """Split ``budget`` among siblings by ``weight``, none above its ``room``.

    The level of water, budget per weight, is the one at which the siblings
    together take the whole budget (none at weight 0); it follows from running sums over the
    siblings in the order in which they fill up. Adds column ``granted``.
    """
    siblings = Window.partitionBy(*parent)
    full_before = siblings.orderBy("fills", *[c for c in LEVELS if c in nodes.columns]).rowsBetween(Window.unboundedPreceding, -1)
    out = nodes.withColumn("asked", budget).withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0))
    out = out.withColumn("fills", F.coalesce(F.try_divide("room", "weight"), F.lit(0.0)))
    out = out.withColumn("used", F.coalesce(F.sum("room").over(full_before), F.lit(0.0)))
    out = out.withColumn("open", F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(full_before), F.lit(0.0)))
    reached = F.try_divide(F.col("asked") - F.col("used"), F.col("open"))
    out = out.withColumn("level", F.max(F.when(reached <= F.col("fills"), reached)).over(siblings))
    granted = F.least(F.col("room"), F.coalesce(F.col("level") * F.col("weight"), F.col("room")))
    return out.withColumn("granted", F.greatest(granted, F.lit(0.0))).drop("fills", "asked", "used", "open", "level")


def budgets(leaves: DataFrame, budget_share: float, max_epochs: int, weights: dict[str, dict[str, float]]) -> DataFrame:
    """Tokens granted to every leaf of (domain, language, source)."""
    nodes = None
    for depth, level in enumerate(LEVELS):
        path = list(LEVELS[: depth + 1])
        here = leaves.groupBy(*path).agg((F.sum("tokens") * max_epochs).cast("double").alias("room"))
        here = here.withColumn("weight", _weight(level, weights.get(level)))
        if nodes is None:
            total = F.sum("room").over(Window.partitionBy()) / max_epochs * budget_share
            nodes = share_out(here, [], total)
        else:
            above = nodes.select(*path[:-1], F.col("granted").alias("above"))
            nodes = share_out(here.join(above, path[:-1]), path[:-1], F.col("above")).drop("above")
    return nodes.select(*LEVELS, F.col("granted"))


def mix(
    docs: DataFrame,
    budget_share: float = 0.6,
    max_epochs: int = 3,
    seed: int = 20,
    domain: Column | None = None,
    weights: dict[str, dict[str, float]] | None = None,
) -> DataFrame:
    """Select documents so that sources meet their target weights.

    The budget is ``budget_share`` of all tokens (white-space words). Returns
    the selected documents' own columns with ``domain``, ``n_tokens`` and
    ``epochs``, the number of times that training reads the document; own
    columns of these names are replaced.
    """
    if domain is None:
        domain = F.when(F.length("text") >= 2000, "long-form").otherwise("short-form")
    weights = {"domain": DOMAIN_WEIGHTS, "language": LANGUAGE_WEIGHTS} if weights is None else weights
    own = [c for c in docs.columns if c not in ("domain", "n_tokens", "epochs")]
    place = F.xxhash64(F.lit(seed), "doc_id", "source")
    keys = {
        "domain": F.coalesce(domain.cast("string"), F.lit("")),
        "language": F.coalesce(F.col("lang").cast("string"), F.lit("")),
        "source_name": F.coalesce(F.col("source").cast("string"), F.lit("")),
    }
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = saved(docs.select(*(c.alias(k) for k, c in keys.items()), place.alias("place"), tokens.alias("n_tokens")), "mixture-sizes")
    sized = sized.where("n_tokens > 0").withColumn("slice", F.shiftrightunsigned("place", 48))
    slices = saved(sized.groupBy(*LEVELS, "slice").agg(F.sum("n_tokens").alias("tokens")), "mixture-slices")

    leaves = slices.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    granted = budgets(leaves, budget_share, max_epochs, weights).join(leaves, list(LEVELS))
    passes = F.floor(F.col("granted") / F.col("tokens"))
    plan = granted.select(*LEVELS, passes.alias("passes"), (F.col("granted") - passes * F.col("tokens")).alias("rest"))
    plan = saved(plan, "mixture-plan")

    in_order = Window.partitionBy(*LEVELS).orderBy("slice")
    ends = slices.withColumn("before", F.sum("tokens").over(in_order) - F.col("tokens")).join(plan, list(LEVELS))
    ends = ends.where("before < rest AND before + tokens >= rest").select(*LEVELS, "slice", "before", "rest")
    in_slice = Window.partitionBy(*LEVELS).orderBy("unsigned")
    last = sized.join(ends, [*LEVELS, "slice"]).withColumn("unsigned", F.col("place").bitwiseAND(F.lit((1 << 48) - 1)))
    last = last.groupBy(*LEVELS, "slice", "before", "rest", "unsigned").agg(F.sum("n_tokens").alias("n_tokens"))
    last = last.withColumn("start", F.col("before") + F.sum("n_tokens").over(in_slice) - F.col("n_tokens")).where("start < rest")
    cuts = last.groupBy(*LEVELS).agg(F.max(F.struct("slice", "unsigned")).alias("cut"))
    plan = saved(plan.join(cuts, list(LEVELS), "left").select(*LEVELS, "passes", "cut"), "mixture-cuts")

    at = F.struct(F.shiftrightunsigned(place, 48).alias("slice"), place.bitwiseAND(F.lit((1 << 48) - 1)).alias("unsigned"))
    chosen = docs.select(F.struct(*own).alias("row"), *(c.alias(f"_{k}") for k, c in keys.items()), at.alias("_at"), tokens.alias("n_tokens"))
    match = [F.col(f"_{k}") == plan[k] for k in LEVELS]
    epochs = F.col("passes") + F.coalesce(F.col("_at") <= F.col("cut"), F.lit(False)).cast("long")
    picked = chosen.where("n_tokens > 0").join(plan, match).withColumn("epochs", epochs).where("epochs > 0")
    return picked.select("row.*", F.col("_domain").alias("domain"), "n_tokens", "epochs")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents, and how often each, make a corpus of the target mixture?"""
    picked = mix(read(spark, base_dir, "documents"))
    return picked.select("doc_id", "domain", "lang", "source", "n_tokens", "epochs")
