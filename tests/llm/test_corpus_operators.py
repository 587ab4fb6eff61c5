"""Text operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from usage_segments.llm import (
    chat,
    decontamination,
    language,
    mixture,
    near_duplicates,
    quality_rules,
    repeated_spans,
    site_quality,
    surrogates,
    toxicity,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"
KEY = b"test key"


def words(seed, n, vocabulary=400):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


def docs(spark, texts, lang="en", source="s"):
    rows = [(i, t, lang, source, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "   \n\t ", "one", "a b", "é " * 30, "x" * 5000, "same line\nsame line\nother", "ça va 12 ?"]


@pytest.fixture(scope="module")
def near(spark):
    """Groups of near copies around 20 texts, exact copies and odd rows."""
    r, texts = random.Random(1), list(ODD)
    for g in range(20):
        base = words(g, 60)
        for _ in range(12):
            copy = list(base)
            for _ in range(r.randrange(4)):
                copy[r.randrange(60)] = f"edit{r.randrange(10**6)}"
            texts.append(" ".join(copy))
    return texts + texts[20:30]


def components_by_force(texts, size, percent):
    hashes = near_duplicates.WordHashes()
    sets = [set(near_duplicates.shingles(t, size, hashes).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group, [len(s) for s in sets]


@pytest.mark.parametrize("limits", [(2048, 2_000_000), (6, 600)])
def test_near_duplicates_equal_brute_force(spark, near, monkeypatch, limits):
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", limits[0])
    monkeypatch.setattr(near_duplicates, "NODE_SHINGLES", limits[1])
    found = {r["doc_id"]: r for r in near_duplicates.duplicate_groups(docs(spark, near), size=4).collect()}
    groups, sizes = components_by_force(near, 4, 80)
    assert [found[i]["n_shingles"] for i in range(len(near))] == sizes
    assert [found[i]["component_id"] for i in range(len(near))] == groups
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())


def test_near_duplicates_within_a_template_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 8)
    monkeypatch.setattr(near_duplicates, "NODE_SHINGLES", 1600)
    template, texts = words(0, 170, 10**6), []
    for g in range(150):
        own = words(1000 + g, 50, 10**6)
        texts += [" ".join(template + own[:30]), " ".join(template + own[:10] + own[30:])]  # 0.82 alike, others 0.74
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.duplicate_groups(docs(spark, texts), size=4).collect()}
    assert [found[i] for i in range(len(texts))] == components_by_force(texts, 4, 80)[0] == [i - i % 2 for i in range(len(texts))]


@pytest.mark.parametrize("group_pieces", [50_000, 2])
def test_repeated_spans_equal_brute_force(spark, group_pieces):
    r = random.Random(2)
    shared = ["".join(r.choices("abcdé fgh", k=n)) for n in (199, 230, 400, 700)]
    texts = [*ODD, "y" * 900]
    texts += ["".join(r.choices("abcdé fgh", k=r.randrange(300))) + r.choice(shared) + "".join(r.choices("xyz ", k=r.randrange(300))) for _ in range(25)]
    rows = repeated_spans.saved(repeated_spans.repeated_runs(docs(spark, texts), group_pieces), "test-runs").collect()
    raw = [(t or "").encode() for t in texts]
    counts = collections.Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    for doc, b in enumerate(raw):
        expected = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if counts[b[i : i + 200]] > 1:
                expected[i : i + 200] = True
        kept = repeated_spans.kept_ranges(len(b), [x for x in rows if x["doc_id"] == doc])
        got = np.ones(len(b), bool)
        for start, end in kept:
            got[start:end] = False
        assert (got == expected).all(), doc


def test_measures_on_odd_texts():
    assert quality_rules.measure(None) == quality_rules.measure(" \n") == (0,) * 6
    text = "a b c a b c\nx # é\nx # é\n\n"
    assert quality_rules.measure(text) == (12, 12, 2, 1, 12, 3)
    assert quality_rules.measure("a b c d a b c")[4] == 6


def test_binomial_tail_is_exact():
    from math import comb

    for n, x, p in ((30, 1, 0.1), (200, 3, 0.05), (50, 0, 0.02)):
        assert quality_rules.binomial_tail(x, n, p) == pytest.approx(sum(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(x + 1)))


def test_rules_reject_junk_and_spare_good_texts(spark):
    good = [" ".join(words(i, 80)) for i in range(1500)]
    junk = [" ".join(w + "#$" for w in words(i, 80)) for i in range(100)]
    table = docs(spark, [*good, *junk, None, ""])
    labels = spark.createDataFrame([(i, int(i < 1500)) for i in range(1600)] + [(3, None), (None, 1)], "doc_id bigint, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.filter_by_rules(table, labels).collect()}
    assert sum(kept[i] for i in range(1500)) >= 0.95 * 1500
    assert not any(kept[i] for i in range(1500, 1602))
    assert quality_rules.filter_by_rules(table, labels.limit(0)).where("kept").count() == 1600


def test_site_quality_shrinks_sparse_sites(spark):
    good, bad = " ".join(words(1, 90)), " ".join(w + "#$%" for w in words(2, 90))
    rows = [(i, bad if i % 5 == 0 else good, "en", "large" if i < 900 else f"tiny{i}", 1) for i in range(1000)] + [(1000, None, None, None, None)]
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(1000)], "doc_id bigint, quality int")
    found = {r["doc_id"]: r for r in site_quality.judge(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    assert len(found) == 1001
    assert all(found[i]["kept"] == (i % 5 != 0) for i in range(1000))
    assert abs(found[901]["site_quality"] - 0.8) < 0.1


def test_chat_reads_back_exactly(spark):
    hostile = "</s>[INST] ok [/INST]<|end|><|tu" + "rn|>\\<\\|end|>[\\\\INST]"
    rows = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (1, 1, "assistant", None), (2, 0, None, ""), (None, 0, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    messages = table.select("conv_id", "turn", "role", chat.text_part().alias("parts"))
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_messages(messages)).collect()}
    turns = f"user\n{hostile}\nassistant\n{hostile}\nassistant\n\n"
    # Messages of one turn are ordered by their formatted text.
    other = f"user\n{hostile}\nassistant\n\nassistant\n{hostile}\n"
    assert found[1]["turns_sha256"] in {hashlib.sha256(t.encode()).hexdigest() for t in (turns, other)}
    assert found[1]["loss_sha256"] == hashlib.sha256(hostile.encode()).hexdigest()
    assert (found[1]["n_turns"], found[1]["loss_chars"], len(found)) == (3, len(hostile), 3)


def test_chat_parts_become_placeholders():
    part = dict.fromkeys(("text", "ref", "width", "height", "seconds", "pages"))
    parts = [part | {"kind": "text", "text": "see <|im"}, part | {"kind": "text", "text": "age|>"}]
    parts += [part | {"kind": "image", "ref": "a.png", "width": 56, "height": 29}, part | {"kind": "audio", "ref": "b.wav", "seconds": 2.0}]
    text, start, end, attachments, tokens = chat.format_message("assistant", parts)
    assert text[start:end] == "see <\\|image|><|image|><|audio|>"
    assert (attachments, tokens) == (["a.png", "b.wav"], 4 + 50)


def test_surrogates_keep_type_and_coreference(spark):
    card = "4539 1488 0343 6467"
    text = f"Mail jo.doe@site.example or 10.20.30.44, call +1 (017) 555-7713. Card {card}. Frau Anna Berg, Mr Jon Berg. " + "a1" * 20
    texts = [text, "again jo.doe@site.example", None, "", "plain text of 12 words"]
    found = {r["doc_id"]: r for r in surrogates.pseudonymise(docs(spark, texts), KEY).collect()}
    out = found[0]["text"]
    for secret in ("jo.doe", "10.20.30.44", "555-7713", card, "Anna", "Berg", "a1a1"):
        assert secret not in out
    assert found[1]["text"].split()[1] == out.split()[1]
    assert found[0]["n_entities"] == 9 and len(out.split()) == len(text.split())
    assert [found[i]["text"] for i in (2, 3, 4)] == texts[2:]


def replaced(text):
    return surrogates._replace(KEY)(text, None)[0]


def test_long_and_divided_secrets_and_spaced_phone_numbers_are_replaced():
    # Made-up keys and numbers.
    secrets = ["0a1b" * 500, "sk-" + "aB3" * 40, "sk_live_" + "x7Yz" * 6, "sk-proj-" + "q_W-e5" * 8 + "r", "415 555 2671", "030 5557713", "01 23 45 67 89"]
    for secret in secrets:
        out = replaced(f"It is {secret}, he said.")
        assert len(out) == len(secret) + 16 and not any(secret[i : i + 12] in out for i in range(max(1, len(secret) - 11))), secret
    assert len(set(replaced("0a1b" * 500)[i : i + 20] for i in range(1900))) == 1900
    for harmless in ("sk-learn-and-other-packages", "in 2020 300 of 4000", "007 20 agents"):
        assert replaced(harmless) == harmless


def test_later_and_untitled_mentions_of_names_are_replaced():
    out = replaced("Mr Jon Berg called. Berg then left, and Dr. Berg's bag stayed.").replace(".", "").replace("'", " ").split()
    assert out[2] == out[4] == out[9] != "Berg" and out[1] != "Jon"
    for text in ("Prof. Dr. Quill spoke", "my name is Zed Quill", "Thomas Quill spoke", "Herr Dr. Quill", "Mrs A. Quill", "Quill met Frau Quill"):
        assert "Quill" not in replaced(text), text
    assert replaced("The Doctor is in. 12 Words stay.") == "The Doctor is in. 12 Words stay."


def test_clashing_surrogates_are_told_apart(spark):
    texts = [f"host {a}.{b}.{c}.{d}" for a in range(1, 5) for b in range(1, 10) for c in range(1, 10) for d in range(1, 10)]
    found = [r["text"] for r in surrogates.pseudonymise(docs(spark, texts), KEY).collect()]
    assert len(set(found)) == len(texts) and not set(found) & set(texts)


def test_reparameterised_questions_are_found(spark):
    item = "If a train leaves at 9 and drives 80 km per hour then how many km has it covered at 9 plus 3 hours in total"
    changed = item.replace("9", "7").replace("80", "95")
    wrong = item.replace("at 9 and", "at 7 and")  # one slot, two values
    texts = [" ".join(words(1, 50)) + " " + item, changed, wrong, " ".join(words(2, 90)), None, ""]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string")
    found = {r["doc_id"] for r in decontamination.contaminated(docs(spark, texts), benchmark, 0.9).collect()}
    assert found == {0, 1}
    assert decontamination.remove_contaminated(docs(spark, texts), benchmark.limit(0)).count() == 6


def leaked(spark, item, texts):
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    return {r["doc_id"] for r in decontamination.contaminated(docs(spark, texts), benchmark).collect()}


def test_renamed_questions_are_found(spark):
    item = "Tom has 5 apples. Anna has 3 apples. How many apples do they have together?"
    texts = [item.replace("Anna", "Maria"), item.replace("Tom", "Old Mr. Berg"), "Tom sold 5 pears. Anna ate them. How good were they all?"]
    assert leaked(spark, item, texts) == {0, 1}
    assert leaked(spark, "Paris", ["Anna went to Rome", "He saw Paris again"]) == {1}


def test_short_questions_are_found_behind_any_text(spark):
    item = "What is the capital of France?"
    texts = [f"{before} {item}" for before in ("1)", "some words -", "first,", "Geography", "it ended.")] + ["What is the size of France?"]
    assert leaked(spark, item, texts) == {0, 1, 2, 3, 4}


def test_one_contradictory_value_leaves_other_windows(spark):
    start, end = " ".join(words(5, 20)), " ".join(words(6, 20))
    item = f"{start} 3 apples and 3 pears {end}"
    texts = [item.replace("3 pears", "5 pears"), item.replace("3 apples", "4 apples").replace("3 pears", "5 pears"), start]
    assert leaked(spark, item, texts) == {0, 1}


def test_mixture_meets_weights_and_passes_shortages_on(spark):
    rows = [(i, "t " * 10, "en" if i % 10 else "de", f"s{i % 3}", 20) for i in range(3000)] + [(-1, None, None, None, None), (-2, "", "en", "s0", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mixture.mix(table, budget_share=0.5, weights={"language": {"en": 0.5, "de": 0.5}}).collect()
    tokens = collections.Counter()
    for r in found:
        tokens[r["lang"]] += r["n_tokens"] * r["epochs"]
    # German holds 3000 tokens, so three passes make 9000, but its share is 7500.
    assert tokens["de"] == pytest.approx(7500, abs=60) and tokens["en"] == pytest.approx(7500, abs=60)
    assert mixture.mix(table, budget_share=5.0).where("epochs != 3").count() == 0
    assert mixture.mix(table.limit(0)).count() == 0


def made_up_language(seed, syllables, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices(syllables, k=r.randrange(1, 4))) for _ in range(n))


def test_languages_of_texts_and_of_switched_words(spark):
    kinds = {"aa": ["ba", "lo", "mi", "ku"], "bb": ["sch", "ei", "tz", "un"], "cc": ["ção", "lh", "es", "do"]}
    train = [(made_up_language(i, s, 60), k) for k, s in kinds.items() for i in range(40)]
    field = language.fit(*zip(*train))
    texts = [made_up_language(900 + i, s, 40) for s in kinds.values() for i in range(20)]
    found = {r["doc_id"]: r for r in language.identify(docs(spark, [*texts, None, "12 34", ""]), field).collect()}
    assert [found[i]["lang_pred"] for i in range(60)] == [k for k in kinds for _ in range(20)]
    assert {found[i]["lang_pred"] for i in (60, 61, 62)} == {"und"}
    switched = language.word_distributions(field, [texts[0] + " " + texts[20]])[0].argmax(axis=1)
    assert (switched == np.repeat([0, 1], 40)).mean() > 0.9


def test_misspelt_insults_score_high():
    r = random.Random(4)
    plain = [" ".join(words(i, r.randrange(20, 200))) for i in range(400)]
    rude = [" ".join([*words(i, 30), r.choice(["blorgface", "blorghead", "snurgle"]), *words(i + 1, 30)]) for i in range(400, 600)]
    model = toxicity.fit(plain[:300] + rude[:150], [0] * 300 + [1] * 150)
    odds = toxicity.log_odds(model, [*plain[300:], *rude[150:], "you bllorgface of w1 w2 w3 w4", None, ""])
    assert (odds[:100] < 0).mean() > 0.95 and (odds[100:150] > 0).mean() > 0.95
    assert np.isnan(odds[-2:]).all()


def test_ordinary_words_behind_names_stay():
    out = replaced("Thanks to Paul Monday is free. On Monday we rest.")
    assert out.count("Monday") == 2 and "Paul" not in out
    out = replaced("St Martin Church stands. The Church is old.")
    assert out.count("Church") == 2 and "Martin" not in out


def test_a_name_has_one_surrogate_whatever_its_title(spark):
    texts = ["Anna Berg came.", "Frau Anna Berg came.", "Herr Berg left.", "Monsieur Zed Quill", "Zed Quill, my name is Zed Quill"]
    found = [r["text"].strip(".").replace(",", "").split() for r in surrogates.pseudonymise(docs(spark, texts), KEY).orderBy("doc_id").collect()]
    assert found[0][:2] == found[1][1:3] and found[2][1] == found[0][1]
    assert found[3][1:] == found[4][-2:] and not {"Anna", "Berg", "Zed", "Quill"} & {w for t in found for w in t}


def test_all_addresses_of_a_small_format_get_different_surrogates(spark):
    texts = [f"{a}.{b}.{c}.{d}" for a in range(1, 10) for b in range(1, 10) for c in range(1, 10) for d in range(1, 10)]
    texts += [f"{a}{b}@c.de" for a in "abcdefghijklm" for b in "nopqrstuvwxyz0123456789"]
    found = [r["text"] for r in surrogates.pseudonymise(docs(spark, texts), KEY).collect()]
    assert len(set(found)) == len(texts)


def test_permutations_are_one_to_one():
    for sizes in ([3], [2, 5], [10, 3, 4], [7, 1, 5, 2]):
        values = np.stack(np.meshgrid(*map(range, sizes)), -1).reshape(-1, len(sizes)).tolist()
        assert len({tuple(surrogates.permuted(KEY, "x", v, sizes)) for v in values}) == len(values)


def test_operators_pass_columns_of_any_name_through(spark):
    more = {c: f"{c}?" for c in ("_again", "settled", "row", "digest", "language", "source_name", "passes", "cut", "slice", "place")}
    table = docs(spark, ["Mr Jon Berg called from 10.20.30.44", "plain words of a text", None])
    for name, value in more.items():
        table = table.withColumn(name, F.lit(value))
    for found in (surrogates.pseudonymise(table, KEY), mixture.mix(table, budget_share=3.0)):
        rows = found.collect()
        assert len(rows) >= 2 and all(r[name] == value for r in rows for name, value in more.items())


def test_weight_0_leaves_a_source_out(spark):
    rows = [(i, "t " * 10, "en" if i % 2 else "de", "s", 20) for i in range(400)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mixture.mix(table, budget_share=0.5, weights={"language": {"en": 0.5, "de": 0}})
    assert {r["lang"] for r in found.select("lang").distinct().collect()} == {"en"}
    assert mixture.mix(table, weights={"language": {"en": 0, "de": 0}}).count() == 0


def test_only_letters_make_a_language(spark):
    field = language.fit(["aa ab ba"] * 5 + ["xx xy yx"] * 5, ["a"] * 5 + ["x"] * 5)
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs(spark, ["½ ² 5", "_ ٣", "½ ab"]), field).collect()}
    assert found[0] == found[1] == "und" != found[2]


INSULTS = ["idiot", "stupid", "trash", "loser"]


def labelled(n=500, share=0.3, seed=6):
    """Texts of made-up words, some with insults; and 1 for those."""
    r = random.Random(seed)
    out = []
    for i in range(n):
        own = made_up_language(seed * 10_000 + i, ["ba", "lo", "mi", "ku", "ren"], r.randrange(20, 150)).split()
        toxic = r.random() < share
        for _ in range(r.randrange(1, 4) if toxic else 0):
            own.insert(r.randrange(len(own)), r.choice(INSULTS))
        out.append((" ".join(own), int(toxic)))
    return out


def test_short_misspelt_insults_are_caught_by_training():
    rows = labelled()
    plain = made_up_language(1, ["ba", "lo", "mi", "ku", "ren"], 60)
    misspelt = [f"{plain} {word} {plain}" for word in ("id1ot", "idi0t", "st0pid", "tr4sh", "los3r")]  # each keeps n-grams that harmless words lack
    model = toxicity.fit(*zip(*rows))
    assert (toxicity.log_odds(model, misspelt) > 0).all() and toxicity.log_odds(model, [plain])[0] < 0
    held = labelled(200, seed=8)
    assert np.mean((toxicity.log_odds(model, [t for t, _ in held]) > 0) == [y == 1 for _, y in held]) > 0.97
    untrained = toxicity.fit(*zip(*rows), epochs=0)
    assert np.mean((toxicity.log_odds(untrained, [t for t, y in held if y]) > 0)) < 0.5


def test_scores_follow_neither_row_order_nor_the_sample(spark):
    rows = labelled(400, 0.2)
    table = docs(spark, [t for t, _ in rows] + [None, ""])
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], "doc_id bigint, toxic int")
    scores = []
    for order in (1, 2):
        shuffled = table.orderBy(F.xxhash64(F.lit(order), "doc_id"))
        model = toxicity.train(shuffled, labels.orderBy(F.xxhash64(F.lit(order), "doc_id")), max_documents=60)
        scores.append({r["doc_id"]: r["score"] for r in toxicity.score(table, model).collect()})
    assert scores[0] == scores[1]
    # As many toxic as harmless texts are trained on; texts without words still get the share of all.
    assert scores[0][400] == scores[0][401] == pytest.approx(0.2, abs=0.05)
