"""Personal data and secrets replaced by keyed surrogates.

E-mail and IPv4 addresses, phone and card numbers, secrets and names are
detected. Names show by a form of address, a title, an introduction ("my name
is") or a common given name; all other mentions of their words in the same
text are then names too. A capitalised word behind a given name counts as the
surname, unless the text also uses it as an ordinary word.

Each is replaced by made-up data of its own type and format. Numbers,
addresses and secrets go through a keyed permutation of all values of their
format (a Feistel network over their characters), so two entities never get one
surrogate, however many there are, and digits stay digits, letters stay letters
of the same case and script, and valid card numbers stay valid. Names have no
such format: theirs are drawn from a keyed digest, and those that clash, with
each other or with a name that occurs, are found by grouping them all and drawn
again, a syllable longer each time. A name's gender is the one that all forms
of address in the corpus agree on, so a name has one surrogate throughout.

Nobody without the key can repeat the mapping. By chance a surrogate may equal
other data of its format; only for the shortest e-mail addresses is that likely.

Edge cases: a null text stays null; an empty text stays empty; texts without
personal data come back unchanged; rows with one ``doc_id`` are all treated;
other columns, whatever their names, pass through.
"""

from __future__ import annotations

import hmac
import re
from functools import lru_cache
from hashlib import shake_256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usage_segments.llm.common import map_batches, read, saved, slices

MALE, FEMALE = "Mr|Herr|Monsieur|Señor|Sr|Г-н|Господин", "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Sra|Г-жа|Госпожа"
TITLE = "Dr|Dra|Prof|Professor|Professorin|Professeur|Profesor|Profesora|Doctor|Doctora|Doktor|Docteur|Mx|Доктор|Профессор"
INTRODUCTION = "[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m'appelle|[Mm]on nom est|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут"
GIVEN = (
    "Alexander|Alice|Andreas|Andrew|Anna|Anne|Antonio|Barbara|Carlos|Carmen|Catherine|Charles|Christine|Christopher|Claudia|Daniel|David|"
    "Elena|Elizabeth|Emily|Emma|Fernando|Francisco|François|Hans|Isabel|Isabelle|Jacques|James|Javier|Jean|Jennifer|Jessica|Joseph|José|"
    "John|Juan|Julia|Jürgen|Karen|Klaus|Laura|Linda|Lucía|Luis|Manuel|Maria|Marie|María|Martin|Mary|Matthew|Michael|Michel|Miguel|Monika|"
    "Nathalie|Patricia|Paul|Pedro|Peter|Philippe|Pierre|Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|Wolfgang|"
    "Александр|Алексей|Анна|Дмитрий|Елена|Иван|Мария|Наталья|Ольга|Сергей|Татьяна"
)
NAME = r"[^\W\d_a-zà-öø-ÿа-я][^\W\d_]+"
ENTITY = re.compile(
    rf"""(?P<email>(?<![\w.+-])[\w.+-]{{1,64}}@[\w-]+(?:\.[\w-]+)+)
    |(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))
    |(?P<secret>(?<![0-9A-Za-z])(?:[0-9a-f]{{32,}}|[0-9A-F]{{32,}}|(?:sk|pk|ghp|AKIA)(?:[-_]?[0-9A-Za-z]{{16,}}(?![\w-])|[-_](?=[a-z_-]*[0-9A-Z])[\w-]{{16,}}|[-_]?[0-9A-Za-z]{{16,}}))(?![0-9A-Za-z]))
    |(?P<card>(?<![\d.-])\d(?:[ -]?\d){{12,18}}(?![\d-]))
    |(?P<phone>(?<![\w+.-])(?:\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}})|\(\d{{3}}\)|\d{{3}}[.-])(?:[ .-]?\d{{2,4}}){{2,4}}(?![\w-])
        |(?<![\w+.-])(?:\d{{3}}\ \d{{3}}[ .-]\d{{4}}|0\d{{1,4}}(?=(?:\ ?\d){{6,11}}(?!\d))(?:\ \d{{2,8}}){{1,4}})(?![\w-]))
    |\b(?:(?:(?P<title_m>{MALE})|(?P<title_f>{FEMALE})|{TITLE}|{INTRODUCTION.replace(" ", "[ ]")})\.?\ (?:(?:{TITLE})\.?\ )*(?:[^\W\d_a-zà-öø-ÿа-я]\.\ ?)*
        |(?=(?:{GIVEN})\b))(?P<name>{NAME}(?:\ {NAME}){{0,2}})""",
    re.VERBOSE,
)
WORD = re.compile(r"[^\W\d_]+")
#: A text without any of these holds no entity, which is cheap to see.
TRIGGER = re.compile(rf"[@0-9]|\b(?:sk|pk|ghp|AKIA)[-_]|\b(?:{MALE}|{FEMALE}|{TITLE}|{INTRODUCTION}|{GIVEN})\b")
#: Words that are capitalised without being names, and words that only stand before ordinary ones.
CALENDAR = frozenset(
    (
        "Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April May June July August September October November December "
        "Montag Dienstag Mittwoch Donnerstag Freitag Samstag Sonntag Januar Februar März Mai Juni Juli Oktober Dezember"
    ).split()
)
ORDINARY = re.compile(
    rf"\b(?:[Tt]he|[Aa]n?|[Tt]his|[Oo]n|[Ii]n|[Aa]t|[Dd](?:er|ie|as|en|em|es)|[Ee]ine?[mnrs]?|[Ii]m|[Aa]m|[Ll][ea]s?|[Uu]ne?|[Ee]l|[Ll]os|[Uu]na?)\ ({NAME})"
)
#: What a name shows by; a text without it needs no search for names.
NAMED = re.compile(rf"\b(?:{MALE}|{FEMALE}|{TITLE}|{INTRODUCTION}|{GIVEN})\b")
#: Syllables of made-up names by script, and endings by script and gender.
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga ge ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se ta te to va ve".split(),
    "cyrillic": "ба бе бо да де до га ка ке ко ла ле ло ма ме мо на не но па пе ра ре ро са се та те то ва ве".split(),
}
ENDINGS = {
    ("latin", "m"): ["rin", "las", "mon", "ric"],
    ("latin", "f"): ["ria", "lina", "mona", "ssa"],
    ("latin", "n"): ["ren", "lis", "mar", "sel"],
    ("cyrillic", "m"): ["рин", "лас", "мон", "рик"],
    ("cyrillic", "f"): ["рия", "лина", "мона", "сса"],
    ("cyrillic", "n"): ["рен", "лис", "мар", "сел"],
}


#: Letters that stand for each other.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ")
PLACES = {letter: (alphabet, at) for alphabet in ALPHABETS for at, letter in enumerate(alphabet)}
ROUNDS = 6
REMEMBERED = 20_000


def _luhn(digits: str) -> int:
    """The check digit that makes ``digits`` plus it a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def permuted(key: bytes, kind: str, values: list[int], sizes: list[int]) -> list[int]:
    """A keyed one-to-one mapping of lists of numbers, each below its size.

    Each half is shifted in turn by what the other half and the key make up.
    """
    half, out = (len(values) + 1) // 2, list(values)
    parts = [range(half), range(half, len(out))]
    for turn in range(ROUNDS):
        moved, kept = parts[turn % 2], parts[1 - turn % 2]
        seed = b"\0".join((key, kind.encode(), bytes((turn,)), bytes(out[i] for i in kept)))
        stream = shake_256(seed).digest(2 * len(moved))
        for at, i in enumerate(moved):
            out[i] = (out[i] + stream[2 * at] + 256 * stream[2 * at + 1]) % sizes[i]
    return out


def surrogate(key: bytes, kind: str, entity: str) -> str:
    """Made-up data in the format of an address, a number or a secret."""
    if kind == "ip":
        return ".".join(map(str, permuted(key, kind, [int(part) for part in entity.split(".")], [256] * 4)))
    start, end = 0, len(entity)
    if kind == "phone" and entity[0] == "+":  # the country code stays, where the number tells its end
        start = re.match(r"\+\d{1,3}(?!\d)|\+\d", entity).end()
    elif kind == "email":
        end = entity.rindex(".")
    elif kind == "card":
        end -= 1
    hexadecimal = kind == "secret" and re.fullmatch("[0-9a-fA-F]+", entity)
    out = list(entity)
    places = [i for i in range(start, end) if entity[i].lower() in PLACES]
    found = [PLACES[entity[i].lower()] for i in places]
    sizes = [6 if hexadecimal and alphabet is ALPHABETS[1] else len(alphabet) for alphabet, _ in found]
    for i, (alphabet, _), value in zip(places, found, permuted(key, kind, [at for _, at in found], sizes)):
        out[i] = alphabet[value].upper() if entity[i].isupper() else alphabet[value]
    if kind == "card":  # as far from the valid check digit as before
        old, new = (re.sub(r"\D", "", "".join(text[:end])) for text in (entity, out))
        out[-1] = str((int(entity[-1]) - _luhn(old) + _luhn(new)) % 10)
    return "".join(out)


def made_up_name(key: bytes, digest: bytes, script: str, gender: str, attempt: int = 0) -> str:
    """A name drawn from a keyed digest, longer at each attempt."""
    syllables, endings = SYLLABLES[script], ENDINGS[script, gender]
    stream = shake_256(key + digest + attempt.to_bytes(4, "big")).digest(2 * (attempt + 5))
    drawn = [stream[i] + 256 * stream[i + 1] for i in range(0, len(stream), 2)]
    return ("".join(syllables[n % len(syllables)] for n in drawn[1:]) + endings[drawn[0] % len(endings)]).capitalize()


def script_of(name: str) -> str:
    return "cyrillic" if re.search("[а-яА-Я]", name) else "latin"


def name_digest(key: bytes, name: str) -> bytes:
    return hmac.digest(key, name.lower().encode("utf-8", "surrogatepass"), "sha256")[:16]


def entities(text: str) -> tuple[list[tuple[int, int, str, str]], dict[str, str]]:
    """(start, end, kind, entity) of all, each word of a name by itself, and the names' genders."""
    if not TRIGGER.search(text):
        return [], {}
    found, genders, ordinary = [], {}, None
    for m in ENTITY.finditer(text):
        if not m["name"]:
            found.append((m.start(), m.end(), m.lastgroup, m[0]))
            continue
        words = list(re.finditer(r"\S+", m["name"]))
        sure = 1 if m.start("name") == m.start() else 2  # a given name alone, or behind a title
        if len(words) > sure and ordinary is None:
            ordinary = CALENDAR.union(ORDINARY.findall(text))
        gender = "m" if m["title_m"] else "f" if m["title_f"] else "n"
        for at, word in enumerate(words):
            if at >= sure and (word[0] in ordinary or re.search(rf"\b{word[0].lower()}\b", text)) or at and word[0] in CALENDAR:
                break
            if genders.get(word[0], "n") == "n":
                genders[word[0]] = gender
    return (_with_names(text, found, genders) if genders else found), genders


def _with_names(text: str, found: list, genders: dict[str, str]) -> list:
    """Adds all mentions of the names between the entities found."""
    out, at = [], 0
    for entity in [*found, (len(text), len(text), "", "")]:
        out += [(word.start(), word.end(), "name", word[0]) for word in WORD.finditer(text, at, entity[0]) if word[0] in genders]
        if entity[2]:
            out.append(entity)
        at = entity[1]
    return out


def _mentions(key: bytes):
    def work(ids, texts):
        out = [], [], [], []
        for doc, text in zip(ids, texts):
            for name, gender in entities(text)[1].items() if text and NAMED.search(text) else ():
                for column, value in zip(out, (doc, name_digest(key, name), script_of(name), gender)):
                    column.append(value)
        return out

    return work


def _attempts(key: bytes):
    """The surrogate of each name at its attempt, as a digest, so that clashes with real names show too."""

    def work(digests, scripts, genders, attempts):
        made = [name_digest(key, made_up_name(key, *row)) for row in zip(digests, scripts, genders, attempts)]
        return digests, scripts, genders, attempts, made

    return work


def settled_names(mentions: DataFrame, key: bytes) -> DataFrame:
    """``digest``, ``gender`` and ``attempt`` of the names that have a gender or whose first surrogate is taken."""
    told = F.collect_set(F.when(F.col("gender") != "n", F.col("gender")))
    names = mentions.groupBy("digest").agg(F.min("script").alias("script"), told.alias("told"))
    names = names.select("digest", "script", F.when(F.size("told") == 1, F.col("told")[0]).otherwise("n").alias("gender"), F.lit(0).alias("attempt"))
    fields = {"digest": "binary", "script": "string", "gender": "string", "attempt": "int", "made": "binary"}
    made = saved(map_batches(names, fields, _attempts, key), "surrogates")
    real = made.select(F.col("digest").alias("made"), F.lit(True).alias("real"))
    while True:
        first = made.groupBy("made").agg(F.min("digest").alias("first"), F.count(F.lit(1)).alias("n"))
        taken = first.join(real, "made", "left").where("n > 1 OR real")
        again = made.join(taken, "made").where("real OR digest != first")
        again = saved(again.select("digest", "script", "gender", (F.col("attempt") + 1).alias("attempt")), "surrogate-clashes")
        if again.isEmpty():
            return made.where("attempt > 0 OR gender != 'n'").select("digest", "gender", "attempt")
        redone = map_batches(again, fields, _attempts, key)
        made = saved(made.join(again.select("digest"), "digest", "left_anti").select(*fields).unionByName(redone), "surrogates")


def _replace(key: bytes):
    made, named, digest = (lru_cache(REMEMBERED)(f) for f in (surrogate, made_up_name, name_digest))

    def one(text, settled):
        if text is None:
            return None, 0
        known = {name["digest"]: (name["gender"], name["attempt"]) for name in settled or ()}
        parts, at, n = [], 0, 0
        for start, end, kind, entity in entities(text)[0]:
            if kind == "name":
                mark = digest(key, entity)
                new = named(key, mark, script_of(entity), *known.get(mark, ("n", 0)))
            else:
                new = made(key, kind, entity)
            parts += text[at:start], new
            at, n = end, n + 1
        return "".join(parts) + text[at:] if parts else text, n

    return one


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text`` and, last, ``n_entities`` replaced."""
    fields = {"doc_id": "bigint", "digest": "binary", "script": "string", "gender": "string"}
    mentions = saved(map_batches(docs.select("doc_id", "text"), fields, _mentions, key), "mentions")
    by_doc = mentions.select("doc_id", "digest").distinct().join(settled_names(mentions, key), "digest")
    by_doc = saved(by_doc.groupBy("doc_id").agg(F.collect_list(F.struct("digest", "gender", "attempt")).alias("settled")), "settled-names")
    own = [c for c in docs.columns if c != "n_entities"]
    # The caller's columns travel in one, so that their names can't clash with others.
    rows = docs.select("doc_id", F.struct(*own).alias("row")).join(by_doc, "doc_id", "left").select("row", "settled")
    at = own.index("text")

    def run(batches):
        one = _replace(key)
        for batch in batches:
            for part in slices(batch):
                columns = part.column(0).flatten()
                done = [one(*row) for row in zip(columns[at].to_pylist(), part.column(1).to_pylist())]
                columns[at] = pa.array([text for text, _ in done], pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in done], pa.int64())], names=[*own, "n_entities"])

    return rows.mapInArrow(run, T.StructType([*(docs.schema[c] for c in own), T.StructField("n_entities", T.LongType())]))


def private_data(spark: SparkSession, base_dir: str, key: bytes = b"corpus-surrogates") -> DataFrame:
    """Every document with its personal data and secrets replaced by surrogates."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key)
