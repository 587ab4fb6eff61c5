"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles. Each of several independent trees
branches them by minwise tokens: documents that share the chosen tokens so far
meet in a node, and only nodes that are too large to compare branch again, so
a similar pair rarely parts. Within a node everything is compared.

Two passes keep the data small. The first works on short sketches and groups
documents whose estimated similarity comes near the limit. The second fetches
the full shingle sets of those groups alone and confirms every link exactly;
a group too large for one task branches into nodes once more. Equal sets are
one document throughout, so copies cost nothing.

A pair at the limit meets in one of the first nodes with probability above
0.9999. Where such nodes are too large to compare, as with texts made from one
template, branching on would part many pairs. The documents of those nodes are
therefore also joined by their rarest shingles, which finds every link that
the trees left out between two groups.

Edge cases: null texts and texts without words have empty sets and link with
nothing; a text shorter than a shingle is one shingle; rows that share a
``doc_id`` are one document for its component, and each is returned.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_segments.llm.common import map_batches, map_groups, read, saved
from usage_segments.operators.components import components

TREES = 10
SKETCH = 64
#: Four standard errors of a sketch below a similarity of 0.8.
MARGIN = 0.2
NODE_ROWS = 2048
NODE_SHINGLES = 2_000_000
DEPTH = 24
#: Buckets in which shingles are counted to tell rare ones from common ones.
COUNTERS = 1 << 20
REMEMBERED = 100_000
MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(17)
FACTORS = (_random.integers(0, 1 << 31, SKETCH, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, SKETCH, dtype=np.uint32)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = out = xxhash.xxh3_64_intdigest(word)
        return out


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ codes[i : i + len(out)]) * MIX
        out ^= out >> np.uint64(32)
    return np.unique(out)


def _sketches(size: int):
    hashes = WordHashes()

    def work(ids, texts):
        counts, digests, minima = [], [], []
        for text in texts:
            found = shingles(text, size, hashes)
            counts.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            short = (found >> np.uint64(32)).astype(np.uint32)
            minima.append(np.array([(short * a + b).min() for a, b in zip(FACTORS, SHIFTS)], np.uint32).tobytes() if len(found) else b"")
        return ids, counts, digests, minima

    return work


def _token(tree: Column, depth: int) -> Column:
    """The minwise token that a document chooses at a depth of a tree."""
    place = (tree * 7 + depth) % SKETCH
    return F.substring("sketch", 1, 4 * SKETCH).substr(place * 4 + 1, F.lit(4))


def branch(rows: DataFrame, key: str, first: int, node_rows: int, node_shingles: int | None) -> tuple[DataFrame, DataFrame | None]:
    """Send each document down every tree until its node can be compared.

    ``rows`` has ``id``, ``sketch``, ``n_shingles`` and the ``key`` within which
    documents are compared; ``first`` tokens are chosen before nodes are first
    counted. Returns each ``id`` once per tree with its ``node``, without
    documents that are alone, and the ``id`` of those whose first node was too
    large, if any: they may have parted from similar ones. Nodes that stay too
    large at :data:`DEPTH` are cut into blocks around their first document.
    """
    trees = rows.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
    tokens = [_token(F.col("tree"), d) for d in range(first)]
    open_nodes = trees.select("id", "n_shingles", "tree", F.xxhash64(key, "tree", *tokens).alias("node"))
    done = crowded = None
    for depth in range(first, DEPTH + 1):
        sizes = open_nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("weight"), F.min("id").alias("head"))
        large = F.col("n") > node_rows
        if node_shingles:
            large = large | ((F.col("weight") > node_shingles) & (F.col("n") > 2))
        sized = saved(open_nodes.join(sizes.where("n > 1").withColumn("large", large), "node"), "tree-level")
        leaves = sized.where("NOT large").select("id", "node")
        done = leaves if done is None else done.unionByName(leaves)
        above = sized.where("large")
        if above.isEmpty():
            return done, crowded
        if crowded is None:
            crowded = above.select("id").distinct()
        # Only documents of large nodes need their sketches again.
        deeper = above.select("id", "n_shingles", "tree", "node").join(rows.select("id", "sketch"), "id")
        open_nodes = deeper.select("id", "n_shingles", "tree", F.xxhash64("node", _token(F.col("tree"), depth)).alias("node"))
    blocks = F.ceil(F.greatest(F.col("n") / node_rows, F.col("weight") / (node_shingles or 1 << 62))).cast("long")
    block = F.when(F.col("id") == F.col("head"), F.sequence(F.lit(0).cast("long"), blocks)).otherwise(F.array(F.pmod(F.xxhash64("id"), blocks)))
    return done.unionByName(above.withColumn("block", F.explode(block)).select("id", F.xxhash64("node", "block").alias("node"))), crowded


def spread_links(n: int, linked_to) -> np.ndarray:
    """For each of ``n`` rows the first row of its connected group.

    ``linked_to(row, rest)`` tells which of the rows ``rest`` link with
    ``row``. A row is compared only with rows that no group holds yet.
    """
    first = np.full(n, -1)
    for seed in range(n):
        if first[seed] >= 0:
            continue
        first[seed], queue = seed, [seed]
        rest = np.flatnonzero(first < 0)
        while queue and len(rest):
            row = queue.pop()
            hit = linked_to(row, rest)
            found = rest[hit]
            first[found] = seed
            queue += found.tolist()
            rest = rest[~hit]
    return first


def _groups(nodes: np.ndarray) -> list[slice]:
    cuts = np.flatnonzero(np.diff(nodes)) + 1
    return [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(nodes)])]


def _estimated(nodes, ids, sketches, least: float):
    """Edges between documents of a node whose sketches agree nearly enough."""
    nodes, ids = nodes.to_numpy(), ids.to_numpy()
    matrix = np.frombuffer(b"".join(sketches.to_pylist()), np.uint32).reshape(-1, SKETCH)
    out = [], []
    for group in _groups(nodes):
        own, names = matrix[group], ids[group]
        first = spread_links(len(own), lambda row, rest: (own[rest] == own[row]).sum(axis=1) >= least * SKETCH)
        moved = np.flatnonzero(first != np.arange(len(own)))
        out[0].append(names[moved])
        out[1].append(names[first[moved]])
    return [np.concatenate(c) for c in out]


def _confirmed(nodes, ids, sets, percent: int):
    """Edges between documents of a node whose full sets are similar enough."""
    nodes, ids = nodes.to_numpy(), ids.to_numpy()
    sizes = np.array([len(s) // 8 for s in sets.to_pylist()])
    codes = np.frombuffer(b"".join(sets.to_pylist()), np.uint64)
    ends = np.cumsum(sizes)
    out = [], []
    for group in _groups(nodes):
        n, names = sizes[group], ids[group]
        _, own = np.unique(codes[ends[group][0] - n[0] : ends[group][-1]], return_inverse=True)
        parts = np.split(own, np.cumsum(n)[:-1])
        marks = np.zeros(own.max() + 1, np.int64)
        held: list = [None, None, None]

        def similar(row, rest):
            if held[0] is not rest:
                lengths = n[rest]
                held[:] = rest, np.concatenate([parts[i] for i in rest]), np.cumsum(lengths) - lengths
            marks[parts[row]] = 1
            common = np.add.reduceat(marks[held[1]], held[2])
            marks[parts[row]] = 0
            return 100 * common >= percent * (n[row] + n[rest] - common)

        first = spread_links(len(n), similar)
        moved = np.flatnonzero(first != np.arange(len(n)))
        out[0].append(names[moved])
        out[1].append(names[first[moved]])
    return [np.concatenate(c) for c in out]


def _sets(size: int):
    hashes = WordHashes()
    return lambda ids, texts: (ids, [shingles(text, size, hashes).tobytes() for text in texts])


def _bucket(codes: np.ndarray) -> np.ndarray:
    return (codes % np.uint64(COUNTERS)).astype(np.int64)


def _counted():
    def work(sets):
        return np.unique(_bucket(np.frombuffer(b"".join(sets), np.uint64)), return_counts=True)

    return work


def _rarest(percent: int, counts: np.ndarray):
    """The shingles of each set, rarest first, of which similar sets share at least one."""

    def work(ids, groups, sets):
        rows = []
        for name, group, raw in zip(ids, groups, sets):
            codes = np.frombuffer(raw, np.uint64)
            often = counts[_bucket(codes)]
            first = np.lexsort((codes, often))[: len(codes) * (100 - percent) // 100 + 1]
            place = np.flatnonzero(often[first] > 1)  # others occur nowhere else
            rows.append((codes[first[place]].view(np.int64), *(np.full(len(place), x) for x in (name, group, len(codes))), place))
        return [np.concatenate(c) for c in zip(*rows)]

    return work


def _similar(percent: int):
    def work(us, vs, firsts, seconds):
        out = [], []
        for u, v, a, b in zip(us, vs, firsts, seconds):
            common = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
            if 100 * common >= percent * ((len(a) + len(b)) // 8 - common):
                out[0].append(u)
                out[1].append(v)
        return out

    return work


def links_between(sets: DataFrame, percent: int) -> DataFrame:
    """Every link between sets of different groups, as edges ``u``, ``v``.

    ``sets`` has ``id``, ``group`` and ``shingles``. With shingles in one order
    for all, the first that two sets share stands early in both if they are
    similar: sets of a and b shingles need percent * (a + b) / (100 + percent)
    in common, and those must fit behind it. As the order begins with rare
    shingles, few pairs pass. Any order gives the same links.
    """
    counted = map_batches(sets.select("shingles"), {"bucket": "bigint", "n": "bigint"}, _counted).groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["bucket"].to_numpy(np.int64)] = counted["n"]
    fields = dict.fromkeys(("shingle", "id", "group", "size", "place"), "bigint")
    rare = saved(map_batches(sets.select("id", "group", "shingles"), fields, _rarest, percent, counts), "rare-shingles")

    # Most holders of a common shingle are in one group already; they are compared with the others only.
    holders = rare.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
    holders = holders.agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    rare = saved(rare.join(holders.select("shingle", "main"), "shingle").withColumn("main", F.col("group") == F.col("main")), "shared-shingles")
    # The smaller set of a pair shares a shingle even earlier.
    small = rare.where(f"(size - place) * {100 + percent} >= {2 * percent} * size")
    u, v = (side.select("shingle", *(F.col(c).alias(f"{name}_{c}") for c in side.columns if c != "shingle")) for side, name in ((small, "u"), (rare, "v")))
    fits = " AND ".join(f"({x}_size - {x}_place) * {100 + percent} >= {percent} * (u_size + v_size)" for x in "uv")
    pairs = [a.join(b, "shingle") for a, b in ((u.where("NOT u_main"), v), (u.where("u_main"), v.where("NOT v_main")))]
    pairs = pairs[0].unionByName(pairs[1]).where(f"u_group != v_group AND u_size <= v_size AND {fits}")
    pairs = pairs.select(F.least("u_id", "v_id").alias("u"), F.greatest("u_id", "v_id").alias("v")).distinct()
    for x in "uv":
        pairs = pairs.join(sets.select(F.col("id").alias(x), F.col("shingles").alias(f"{x}_shingles")).hint("merge"), x)
    return map_batches(pairs.select("u", "v", "u_shingles", "v_shingles"), {"u": "bigint", "v": "bigint"}, _similar, percent)


def duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents link if ``percent`` or more of their united shingles of
    ``size`` words are common to both; a component is named by its smallest
    ``doc_id``, the one that is kept.
    """
    texts = docs.select("doc_id", "text")
    fields = {"doc_id": "bigint", "n_shingles": "bigint", "digest": "binary", "sketch": "binary"}
    sketched = saved(map_batches(texts, fields, _sketches, size), "sketches")
    classes = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest")
    classes = saved(classes.agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "classes")

    edge = {"u": "bigint", "v": "bigint"}
    nodes, crowded = branch(classes.select("id", "n_shingles", "sketch", F.lit(0).alias("all")), "all", 2, NODE_ROWS, None)
    near = map_groups(nodes.join(classes.select("id", "sketch"), "id").select("node", "id", "sketch"), "node", edge, _estimated, percent / 100 - MARGIN)
    rough = saved(components(near.distinct()), "rough-groups")

    members = classes.join(rough.select(F.col("node").alias("id"), F.col("component").alias("all")), "id").select("id", "n_shingles", "sketch", "all")
    sizes = members.groupBy("all").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("weight"))
    members = saved(members.join(sizes, "all"), "members")
    small = F.col("weight") <= NODE_SHINGLES
    units = members.where(small).select("id", F.xxhash64("all").alias("node"))
    large = members.where(~small).select("id", "n_shingles", "sketch", "all")
    if not large.isEmpty():
        nodes, more = branch(large, "all", 1, 8 * NODE_ROWS, NODE_SHINGLES)
        units = units.unionByName(nodes)
        crowded = more if crowded is None else crowded if more is None else crowded.unionByName(more).distinct()
    # Members grow with the corpus, so texts are always dealt out by document, never matched by a broadcast.
    def sets_of(ids: DataFrame) -> DataFrame:
        wanted = texts.join(ids.select(F.col("id").alias("doc_id")).hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
        return map_batches(wanted, {"id": "bigint", "shingles": "binary"}, _sets, size)

    links = map_groups(units.join(sets_of(members), "id").select("node", "id", "shingles"), "node", edge, _confirmed, percent, rows=4096)
    found = saved(components(links), "groups").select(F.col("node").alias("id"), "component")
    if crowded is not None:
        sets = sets_of(crowded).join(found, "id", "left").select("id", F.coalesce("component", "id").alias("group"), "shingles")
        missed = saved(links_between(saved(sets, "crowded-sets"), percent), "missed-links")
        if not missed.isEmpty():
            joined = components(found.select(F.col("id").alias("u"), F.col("component").alias("v")).unionByName(missed))
            found = saved(joined, "joined-groups").select(F.col("node").alias("id"), "component")

    named = classes.select("digest", "id").join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    out = sketched.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents, as they are, without all but one of each group."""
    gone = saved(duplicate_groups(docs, size, percent).where("NOT kept").select("doc_id").distinct(), "duplicates")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are near copies of one another?"""
    return duplicate_groups(read(spark, base_dir, "documents"), size=4)
