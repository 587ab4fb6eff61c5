"""Search, encoders, streaming and jobs."""

import datetime as dt

import numpy as np
import pytest

from pyspark.sql import functions as F

from usage_segments.functions import encoder as encoders
from usage_segments.functions.encoder import BatchEncoder, hashing_encode
from usage_segments.plans import search
from usage_segments.streaming import golden_stream
import oracle


def test_hashing_encoder_unit_length_and_lexical():
    v = hashing_encode(["Customer 7: 3 voice calls", "", "customer 7 3 voice calls"])
    assert np.allclose(np.linalg.norm(v, axis=1), [1, 0, 1])
    assert float(v[0] @ v[2]) == 1.0


def test_encoder_hashes_shared_words_once(monkeypatch):
    hashed, xxh64 = [], encoders.xxhash.xxh64_intdigest
    monkeypatch.setattr(encoders.xxhash, "xxh64_intdigest", lambda b: hashed.append(b) or xxh64(b))
    v = hashing_encode(["voice calls", "Voice calls, voice", ""])
    assert sorted(hashed) == [b"calls", b"calls voice", b"voice", b"voice calls"]
    assert (v[0] == hashing_encode(["voice calls"])[0]).all() and not v[2].any()


def test_vectors_of_a_batch_have_unit_length_to_the_digit(spark):
    texts = spark.createDataFrame([("voice calls, voice",), ("",), (None,), ("7 MB data",)], "text string")
    model = BatchEncoder("counts", lambda batch: np.array([[len(t), t.count("a"), 0.1 * len(t)] for t in batch]))
    plain = F.array(F.length("t"), F.length("t") - F.length(F.replace("t", F.lit("a"))), F.length("t") * 0.1).cast("array<float>")
    wanted = encoders.with_l2_normalized(texts.withColumn("t", F.coalesce("text", F.lit(""))).withColumn("v", plain), "v", "vector")
    got = model.with_vector(texts, "text", "vector")
    assert sorted(got.collect(), key=str) == sorted(wanted.select("text", "vector").collect(), key=str)


def test_top_k_reads_vectors_where_they_lie(spark, small_dir):
    found = search.vector_top_k(spark, small_dir)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and not any(word in plan for word in ("CoGroup", "Join", "Repartition"))


def test_stream_resumes_without_repeats(spark, small_dir, tmp_path):
    first = golden_stream.golden_table_stream(spark, small_dir, root=str(tmp_path), run="r1").count()
    again = golden_stream.golden_table_stream(spark, small_dir, root=str(tmp_path), run="r1").count()
    assert first == again


def test_refresh_embeds_only_what_is_missing(spark, small_dir, tmp_path):
    log, root = tmp_path / "embedded", str(tmp_path / "tables")
    log.touch()

    def encoder(most):
        """Notes the texts it embeds, and fails beyond ``most`` of them."""

        def encode(texts):
            if len(log.read_text().splitlines()) + len(texts) > most:
                raise RuntimeError("interrupted")
            with log.open("a") as f:
                f.writelines(t.replace("\n", " ") + "\n" for t in texts)
            return hashing_encode(texts)

        return BatchEncoder("hash384-test", encode)

    wanted = search.embedding_refresh_plan(spark, small_dir, current="hash384-test").where("action != 'delete'").count()
    with pytest.raises(Exception, match="interrupted"):
        search.embedding_refresh(spark, small_dir, encoder(wanted // 2), root)
    assert 0 < len(log.read_text().splitlines()) <= wanted // 2
    # A task of the interrupted chunk may have noted texts whose vectors were lost.
    first = search.embedding_refresh(spark, small_dir, encoder(2 * wanted), root)
    assert first.count() == first.select("subscriberid", "text_hash").distinct().count() == wanted
    assert len(log.read_text().splitlines()) < 1.5 * wanted
    again = search.embedding_refresh(spark, small_dir, encoder(0), root)
    assert again.exceptAll(first).count() == 0 and again.count() == wanted
    hits = search.semantic_search(spark, small_dir, None, root)
    assert hits.where("similarity_score > 1.000001").count() == 0 < hits.count()
