"""The ranking against plain Python. All texts are made up for the tests."""

import math
import random
import re

import pytest

from usage_segments.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def ranking(docs, items, top):
    """(item, rank, doc, score) by the formula, document by document."""
    split = [(i, terms(t)) for i, t in docs]
    n_docs, length = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    out = []
    for item, text in items:
        scored = []
        for doc, own in split:
            score = 0
            for t in terms(text):
                tf, df = own.count(t), sum(t in other for _, other in split)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                if tf:
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * (75 + 25 * len(own) * n_docs // length)))
            if score and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def found(frame):
    return sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in frame.collect())


@pytest.fixture(scope="module")
def table():
    r = random.Random(3)
    pool = ["the", "The", "a", "aa", "é", "É", "straße", "x1", "don't", "co-op", "日本", "a_b", "end."]
    docs = [(i, r.choice([" ", "\n", " - "]).join(r.choices(pool, k=r.randrange(1, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " .,; "), (303, "the " * 40_000), (7, "aa aa x1"), (None, "aa x1 é"), (305, docs[5][1])]
    items = [(1, "The a aa AA, don't"), (2, "É é straße"), (3, "nowhere"), (4, None), (5, "??"), (6, "日本 a_b x1"), (6, "日本 a_b x1"), (7, "the")]
    return docs, items


@pytest.mark.parametrize("part_bytes", [1 << 24, 12])
def test_ranking_equals_the_formula(spark, table, monkeypatch, part_bytes):
    monkeypatch.setattr(lexical_search, "PART_BYTES", part_bytes)
    docs, items = table
    frames = [spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5), spark.createDataFrame(items, "item_id bigint, text string")]
    assert found(lexical_search.search(*frames, top=20)) == ranking(docs, sorted(set(items), key=str), 20)


def test_empty_tables(spark, table):
    docs = spark.createDataFrame(table[0], "doc_id bigint, text string")
    items = spark.createDataFrame(table[1], "item_id bigint, text string")
    assert found(lexical_search.search(docs.limit(0), items)) == found(lexical_search.search(docs, items.limit(0))) == []
