"""All stages of the pipeline on odd rows and on an empty table. All texts are made up."""

import random

import corpus_pipeline


def prose(seed, syllables, n=120):
    r = random.Random(seed)
    return " ".join("".join(r.choices(syllables, k=r.randrange(1, 4))) for _ in range(n))


LANGUAGES = {"en": ["the", "an", "ou", "sh"], "de": ["sch", "ei", "tz", "un"]}
QUESTION = "If a train leaves at 9 and drives 80 km per hour then how many km has it covered after 3 hours in total"
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, cut string, settled string"


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_take_effect_on_odd_rows(spark, tmp_path):
    texts = [(prose(i, s), lang) for i in range(60) for lang, s in LANGUAGES.items()]
    texts += [texts[0], (texts[2][0] + " more", "en"), (prose(900, LANGUAGES["en"]) + " " + QUESTION, "en"), (None, None), ("", "en"), ("12 ²", None)]
    texts += [("Mr Jon Berg called. " + prose(901, LANGUAGES["en"]), None)]
    rows = [(i, t, lang, None if i % 9 == 0 else f"s{i % 2}", None, "x", None) for i, (t, lang) in enumerate(texts)] + [(None, prose(902, LANGUAGES["de"]), "de", "s0", 1, "x", None)]
    folder = write(spark, tmp_path, rows)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "test-stage")
        assert docs.columns[:7] == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not {123, 124, 125} & set(kept["language"]) and {0, 2, 120, 121, 122, 126, None} <= set(kept["language"])
    assert not {120, 121} & set(kept["near-duplicates"]) and {0, 2} <= set(kept["near-duplicates"])
    assert set(kept["near-duplicates"]) - set(kept["decontamination"]) == {122}
    assert "Berg" not in kept["personal data"][126] and kept["personal data"].keys() == kept["decontamination"].keys()
    assert 0 < len(kept["mixture"]) < len(kept["personal data"])


def test_an_empty_table_gives_an_empty_selection(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [])).count() == 0
