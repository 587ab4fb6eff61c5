"""The manifest against a tree built in plain Python. All rows are made up for the tests."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from usage_segments.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, digest string, place int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """Root, and the siblings of every leaf on the way to it."""
    proofs, where = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for below in where[i]:
                    proofs[below] += "".join(nodes[j] for j in run if j != i)
        where = [[below for i in run for below in where[i]] for run in runs]
        nodes = [h(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    trees, out = [], {}
    for lang in sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *tree([leaf(r) for r in own])))
    root, upper = tree([subroot for _, subroot, _ in trees])
    for (own, subroot, proofs), above in zip(trees, upper):
        for r, proof in zip(own, proofs):
            out.setdefault((r[0], leaf(r)), []).append((subroot, root, h(proof + above)))
    return out


def odd_rows(n, languages):
    r = random.Random(5)
    rows = [(i, f"s{i % 3}", r.choice(languages), i, r.choice(["Ab c", "", None, "é ñ", "x" * 3000]), "-", 1) for i in range(n)]
    return rows + [(None, None, None, None, None, None, None), rows[0], rows[0], (3, "s", "en", 2, "Other", "", 0)]


@pytest.mark.parametrize(("depth", "n", "languages"), [(1, 700, ["en", "en", "en", "de", None]), (4, 700, ["en", "de"]), (1, 90, [f"l{i}" for i in range(30)])])
def test_manifest_equals_a_tree_in_plain_python(spark, depth, n, languages):
    rows = odd_rows(n, languages)
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 2 == 0, manifest.row_digest(text=F.lower("text")))
    found = manifest.manifest(docs, changed, depth).collect()
    wanted = expected(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], r["proof_sha256"]) in wanted[r["doc_id"], r["leaf"]]
    capital = {(r[0], leaf(r)) for r in rows if r[0] is not None and r[0] % 2 == 0 and r[4] in ("Ab c", "Other")}
    assert {(r["doc_id"], r["leaf"]) for r in found if not r["verified"]} == capital


def test_a_version_is_the_root_of_the_changed_table(spark):
    rows = odd_rows(100, ["en", "de"])
    changed = [(*r[:4], "new", *r[5:]) if r[0] == 50 else r for r in rows]
    docs = spark.createDataFrame(rows, SCHEMA)
    version = manifest.manifest(docs, F.when(F.col("doc_id") == 50, manifest.row_digest(text=F.lit("new")))).where("NOT verified").collect()
    other = manifest.manifest(spark.createDataFrame(changed, SCHEMA)).first()
    assert [r["folded_root"] for r in version] == [other["root"]]
    assert version[0]["copied"][-1] == other["root"] and len(version[0]["copied"]) == 3


def test_single_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "s", "en", 3, "one", "", 0)], SCHEMA)
    (row,) = manifest.manifest(docs).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["proof_sha256"] == h("")
    assert manifest.manifest(docs.limit(0)).count() == 0
