"""A Merkle manifest of a table: one digest that fixes every row, and a proof per row.

Each row is a leaf. Leaves of one language, in the order of ``doc_id``, form a
tree in which up to :data:`FAN` consecutive nodes share a parent; the trees'
roots, in the order of the language, form one more such tree, whose root
stands for the whole table.

Trees are persistent: a changed row doesn't alter the tree but makes a version
of it, which copies the changed leaf's ancestors and shares all other nodes.
Blocks of :data:`FAN` ** ``depth`` aligned leaves are built by one task
each; their tops are the leaves of the next tier, which is dealt out again. On
the way back each block learns the siblings above it, so that a version's path
is copied up to the root where its leaf lies. No task holds more than a run of
blocks, and the number of passes grows with the logarithm of the rows.

Edge cases: nulls are told apart from empty values; a null language is a tree
of its own, the first; rows that share a ``doc_id`` are ordered by their
digests, and equal rows are leaves of their own; further columns are not part
of the manifest; an empty table has no rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_segments.llm.common import map_groups, read, saved
from usage_segments.operators.ranking import with_positions

FAN = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Length of a digest in hexadecimal digits.
HEX = 64
NODE = {"tree": "bigint", "place": "bigint", "size": "bigint", "digest": "string"}
PATH = {"tree": "bigint", "place": "bigint", "above": "array<string>", "subroot": "string"}
PROOF = {
    "doc_id": "bigint",
    "leaf": "string",
    "subroot": "string",
    "proof_sha256": "string",
    "folded_root": "string",
    "copied": "array<string>",
}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(**changed: Column) -> Column:
    """Digest of a row's fields, some of them replaced."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def levels_of(leaves: list[str], size: int, depth: int) -> list[list[str]]:
    """The runs of siblings on each level of a block, and its top last.

    A tree whose ``size`` fits one block ends where one node remains; a block
    of a larger one has ``depth`` levels, however few leaves it holds.
    """
    runs, level = [], leaves
    while len(level) > 1 if size <= FAN**depth else len(runs) < depth:
        runs.append(["".join(level[i : i + FAN]) for i in range(0, len(level), FAN)])
        level = [digest(run) for run in runs[-1]]
    return [*runs, level]


def siblings(runs: list[list[str]], place: int) -> Iterator[str]:
    """What stands left and right of a node and of its ancestors, level by level."""
    for run in runs:
        at = place % FAN * HEX
        place //= FAN
        yield run[place][:at]
        yield run[place][at + HEX :]


def copy_path(node: str, beside: list[str]) -> list[str]:
    """The new ancestors of a node that replaces another, the root last."""
    out = []
    for left, right in zip(beside[::2], beside[1::2]):
        node = digest(left + node + right)
        out.append(node)
    return out


def _blocks(keys: pa.Array, places: pa.Array) -> Iterator[np.ndarray]:
    """Row numbers of each block, in the order of their places."""
    keys, places = keys.to_numpy(), places.to_numpy()
    order = np.lexsort((places, keys))
    ends = np.flatnonzero(np.diff(keys[order])) + 1
    return iter(np.split(order, ends)) if len(order) else iter(())


def _tops(keys, trees, places, sizes, digests, depth):
    block = FAN**depth
    out = [], [], [], []
    for rows in _blocks(keys, places):
        first = int(rows[0])
        size = sizes[first].as_py()
        top = levels_of(digests.take(pa.array(rows)).to_pylist(), size, depth)[-1][0]
        for column, value in zip(out, (trees[first].as_py(), places[first].as_py() // block, -(-size // block), top)):
            column.append(value)
    return out


def _traced(keys, trees, places, sizes, digests, above, subroots, depth):
    """Siblings above every node of a tier; each block starts with those above itself."""
    out = [], [], [], []
    for rows in _blocks(keys, places):
        head, *members = rows.tolist()
        upper, subroot = above[head].as_py(), subroots[head].as_py()
        runs = levels_of([digests[i].as_py() for i in members], sizes[members[0]].as_py(), depth)[:-1]
        for place, i in enumerate(members):
            for column, value in zip(out, (trees[i].as_py(), places[i].as_py(), [*siblings(runs, place), *upper], subroot)):
                column.append(value)
    return out


def _proved(keys, trees, places, sizes, digests, above, subroots, ids, changed, depth):
    out = [], [], [], [], [], []
    for rows in _blocks(keys, places):
        head, *members = rows.tolist()
        upper, subroot = above[head].as_py(), subroots[head].as_py()
        leaves = digests.take(pa.array(members, pa.int64())).to_pylist()
        *runs, (top,) = levels_of(leaves, sizes[members[0]].as_py(), depth)
        end = "".join(upper)
        unchanged = (copy_path(top, upper) or [top])[-1]
        for place, (i, leaf) in enumerate(zip(members, leaves)):
            own, new = list(siblings(runs, place)), changed[i].as_py()
            copied = copy_path(new, own + upper) if new is not None else []
            root = unchanged if new is None else copied[-1] if copied else new
            for column, value in zip(out, (ids[i].as_py(), leaf, subroot, digest("".join(own) + end), root, copied)):
                column.append(value)
    return out


def _keyed(nodes: DataFrame, depth: int, *more: str) -> DataFrame:
    """Nodes of a tier with the number of their block, which no other tree's has."""
    return nodes.select((F.col("tree") + F.floor(F.col("place") / FAN**depth)).alias("key"), *NODE, *more)


def tiers(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """``leaves`` and the tops of their blocks, tier by tier, until each tree has one node.

    ``tree`` is a number such that those of other trees are not within
    ``size`` above it, ``place`` a node's place in its tree and ``size`` the
    number of the tree's nodes on that tier.
    """
    out = [leaves]
    while not out[-1].where("size > 1").isEmpty():
        out.append(saved(map_groups(_keyed(out[-1], depth), "key", NODE, _tops, depth), "manifest-tier"))
    return out


def _below(nodes: DataFrame, above: DataFrame, depth: int, *more: str) -> DataFrame:
    """A tier's nodes, each block behind a row that holds what is above it."""
    nothing = [F.lit(None).cast(nodes.schema[c].dataType).alias(c) for c in ("size", "digest", *more)]
    # A block's first row has a place before all others.
    heads = above.select((F.col("tree") + F.col("place")).alias("key"), "tree", F.lit(-1).cast("long").alias("place"), *nothing[:2], "above", "subroot", *nothing[2:])
    members = _keyed(nodes, depth, *more)
    nothing = [F.lit(None).cast("array<string>").alias("above"), F.lit(None).cast("string").alias("subroot")]
    return heads.unionByName(members.select("key", *NODE, *nothing, *more))


def trace(grown: list[DataFrame], above: DataFrame, depth: int) -> DataFrame:
    """Siblings above the nodes of the first tier, given those above the last one's tops."""
    for nodes in reversed(grown):
        above = saved(map_groups(_below(nodes, above, depth), "key", PATH, _traced, depth), "manifest-paths")
    return above


def manifest(docs: DataFrame, changed: Column | None = None, depth: int = 4) -> DataFrame:
    """A proof per row of ``docs``, and the version of the tree that its change makes.

    ``changed`` is the digest of the row's new content, null where it stays;
    ``depth`` is how many levels of a tree one task builds.
    Returns ``doc_id``, ``leaf``, ``subroot`` (root of the language's tree),
    ``root``, ``proof_sha256`` (digest of all siblings on the way up),
    ``folded_root`` (root of the row's version), ``copied`` (the version's own
    nodes above the leaf) and ``verified``: is that root the table's?
    """
    changed = F.lit(None).cast("string") if changed is None else changed
    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), row_digest().alias("digest"), changed.alias("changed"))
    rows = saved(rows, "manifest-digests")
    rows = with_positions(rows.withColumn("order", F.struct("lang", "doc_id", "digest")), "order").drop("order")
    trees = saved(rows.groupBy("lang").agg(F.min("pos").alias("tree"), F.count(F.lit(1)).alias("size")), "manifest-trees")
    leaves = rows.join(trees.withColumnRenamed("lang", "own"), F.col("lang").eqNullSafe(F.col("own")))
    leaves = saved(leaves.select("tree", (F.col("pos") - F.col("tree")).alias("place"), "size", "digest", "doc_id", "changed"), "manifest-leaves")

    grown = tiers(leaves, depth)
    subroots = with_positions(grown[-1].select(F.col("tree").alias("own"), "digest"), "own", "place")
    subroots = saved(subroots.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(trees.count()).cast("long").alias("size"), "digest", "own"), "manifest-roots")
    upper = tiers(subroots, depth)
    root = upper[-1].first()
    start = upper[-1].select("tree", "place", F.array().cast("array<string>").alias("above"), F.lit(None).cast("string").alias("subroot"))
    above = trace(upper[:-1], start, depth)
    above = above.join(subroots.select("place", "own", "digest"), "place")
    above = above.select(F.col("own").alias("tree"), F.lit(0).cast("long").alias("place"), "above", F.col("digest").alias("subroot"))

    proofs = map_groups(_below(leaves, trace(grown[1:-1], above, depth), depth, "doc_id", "changed"), "key", PROOF, _proved, depth)
    return proofs.withColumn("root", F.lit(root and root["digest"]).cast("string")).withColumn("verified", F.col("folded_root") == F.col("root"))


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does the manifest notice that every third document lost its capital letters?"""
    docs = read(spark, base_dir, "documents")
    lowered = row_digest(text=F.translate("text", string.ascii_uppercase, string.ascii_lowercase))
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered)
    return manifest(docs, tampered).select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
