"""Personal data replaced by surrogates of the same kind, gender, script and format.

A surrogate is a keyed permutation of the original within all strings of its format: digits stay
digits, vowels stay vowels, capitals stay capitals, and everything else stays in place. The same
original gets the same surrogate everywhere, two originals never share one, and none that has a
letter or digit keeps its value. Given names are permuted within a list of names of the same gender and script.
"""

from __future__ import annotations

import re
import secrets
from functools import lru_cache
from hashlib import blake2b
from math import isqrt
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: Common given names by script and gender.
GIVEN_NAMES = {
    "latin female": "Alice Amanda Amelia Amy Angela Anna Barbara Brenda Camille Carmen Carol Charlotte Claire Cynthia Deborah Donna Dorothy Elena Elizabeth Emily Emma Fatima Hannah Heidi Helen Ingrid Isabella Jennifer Jessica Julia Karen Katharina Katherine Kimberly Laura Linda Lisa Lucia Margaret Maria Marie Mary Melissa Michelle Nancy Nicole Olivia Patricia Paula Priya Rachel Rebecca Ruth Sandra Sarah Sharon Sofia Sophie Stephanie Susan".split(),
    "latin male": "Ahmed Alexander Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Donald Edward Eric Felix Francois Gary George Hans Henry Jacques James Jason Javier Jeffrey John Jonathan Jose Joseph Joshua Juan Kenneth Kevin Klaus Larry Lukas Matthew Michael Miguel Mohammed Nicholas Patrick Paul Peter Pierre Rahul Raymond Richard Robert Ronald Ryan Samuel Scott Stephen Steven Thomas Timothy William Wolfgang".split(),
    "cyrillic female": "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "cyrillic male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей Юрий".split(),
}
#: Characters that may stand for each other.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "аеиоу", "бвгдзклмнпрст", "АЕИОУ", "БВГДЗКЛМНПРСТ"]
HEX_ALPHABETS = ["0123456789", "abcdef", "ABCDEF"]
ENTITIES = ArrayType(
    StructType(
        [
            StructField("kind", StringType()),
            StructField("begin", IntegerType()),
            StructField("end", IntegerType()),
            StructField("surrogate", StringType()),
        ]
    )
)
TITLES = "Mrs Mr Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señora Señor Sra Sr г-жа г-н".split()

DIGIT_PATTERN = re.compile(
    r"(?P<ip>(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?![0-9]|\.[0-9]))"
    r"|(?P<key>\b(?:AKIA|ASIA)[0-9A-Z]{16}\b)"
    r"|(?P<hex>\b(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{32,64}\b)"
    r"|(?P<iban>\b[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b)"
    r"|(?P<card>(?<![\w.-])[2-6][0-9]{3}(?P<gap>[ -]?)[0-9]{4}(?P=gap)[0-9]{4}(?P=gap)[0-9]{4}(?![\w-]))"
    r"|(?P<ssn>(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))"
    r"|(?P<phone>(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ ]?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])|(?<![\w+])\+[0-9]{8,15}(?!\w))"
)
#: National and international groupings of phone numbers in Europe.
PHONE_PATTERN = re.compile(
    r"(?<![\w+])(?<![0-9][.,-])(?:"
    r"\+(?=(?:[ ()./-]{0,3}[0-9]){8,15}(?![0-9]))[1-9][0-9]{0,2}[ .-]?(?:\(0\) ?)?(?:\([0-9]{1,5}\) ?|[0-9]{1,5}[ ./-])[0-9]{2,8}(?:(?:\.[0-9]{2,4}){1,4}|(?:[ -][0-9]{2,4}(?!\.[0-9])){0,4})"
    r"|0[1-9](?:[ .-]?[0-9]{2}){4}"
    r"|[6-9][0-9]{2}(?:[ .-][0-9]{2}){3}|[89][0-9][ .-][0-9]{3}(?:[ .-][0-9]{2}){2}"
    r"|(?=(?:[ ()/-]{0,3}[0-9]){8})(?:\(0[1-9][0-9]{1,4}\) ?|0[1-9][0-9]{1,4}(?: ?/ ?|[ -]))[0-9]{2,8}(?:[ -][0-9]{2,4}(?!\.[0-9])){0,3}"
    r")(?![\w-])"
)
#: Card numbers of 13 to 19 digits, which also need a right check digit.
CARD_PATTERN = re.compile(
    r"(?<![\w.-])[2-6](?:[0-9]{12,18}|[0-9]{3}(?P<gap>[ -])(?:[0-9]{6}(?P=gap)[0-9]{4,5}|[0-9]{4}(?P=gap)[0-9]{4}(?P=gap)[0-9]{1,4}(?:(?P=gap)[0-9]{1,3})?))(?![\w-])"
)
EMAIL_PATTERN = re.compile(r"(?<![\w.+-])(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,})")
#: A title or given name before another word. It begins with plain words, which lets the search
#: skip to their first letters.
NAME_PATTERN = re.compile(rf"({'|'.join(TITLES + [n for names in GIVEN_NAMES.values() for n in names])})(\.?)(?= \w)")
CAPITALISED = r"[^\W\d_a-zа-я](?:[^\W\d_]|[-'’](?=[^\W\d_]{2}))+"
PARTICLES = "da de del della der di dos du la las le los van von y zu".split()
#: The next word of a name, after particles and initials.
NEXT_NAME = re.compile(rf" (?:(?:{'|'.join(PARTICLES)}|[^\W\d_a-zа-я]\.) )*({CAPITALISED})\b")
WORD = re.compile(rf"\b{CAPITALISED}")
ALL_GIVEN = {n for names in GIVEN_NAMES.values() for n in names}
HAS_DIGIT = re.compile("[0-9]")


def _shift(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of 0..size-1 without fixed points: one step along a keyed cycle."""
    if size < 2:
        return value
    a = isqrt(size - 1) + 1
    b = -(-size // a)

    def draw(i: int, x: int) -> int:
        return int.from_bytes(blake2b(b"%d %d %d" % (size, i, x), key=key, digest_size=16).digest())

    def mix(x: int, back: bool) -> int:
        while True:
            left, right = divmod(x, b)
            for i in (range(5, -1, -1) if back else range(6)):
                sign = -1 if back else 1
                if i % 2:
                    right = (right + sign * draw(i, left)) % b
                else:
                    left = (left + sign * draw(i, right)) % a
            x = left * b + right
            if x < size:
                return x

    return mix((mix(value, False) + 1) % size, True)


@lru_cache(10_000)
def _neighbours(letter: str) -> str:
    """Letters of the same script and case: those of its kind among the 64 code points around it."""
    first = ord(letter) & ~63
    near = (chr(point) for point in range(first, first + 64))
    return "".join(c for c in near if category(c) == category(letter) and not any(c in a for a in ALPHABETS))


def _same_format(text: str, key: bytes, alphabets: list[str] = ALPHABETS) -> str:
    """Another string with the same kinds of characters in the same places.

    Letters outside the alphabets stay, unless the text has no other: then they change within
    their script.
    """
    where = [next((a for a in alphabets if c in a), "") for c in text]
    if not any(where):
        where = [_neighbours(c) if c.isalpha() else "" for c in text]
    value, size = 0, 1
    for c, a in zip(text, where):
        if a:
            value, size = value * len(a) + a.index(c), size * len(a)
    value, out = _shift(value, size, key), list(text)
    for i in range(len(text) - 1, -1, -1):
        if where[i]:
            value, at = divmod(value, len(where[i]))
            out[i] = where[i][at]
    return "".join(out)


def _check_digit(digits: str) -> int:
    """Luhn check digit of a number without it."""
    return -sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


@lru_cache(100_000)
def surrogate(kind: str, text: str, key: bytes) -> str:
    """The surrogate of one detected entity; distinct entities have distinct surrogates."""
    if kind == "ip":
        value = int.from_bytes(bytes(map(int, text.split("."))))
        return ".".join(map(str, _shift(value, 1 << 32, key).to_bytes(4)))
    if kind == "key":
        return text[:4] + _same_format(text[4:], key)
    if kind == "hex":
        return _same_format(text, key, HEX_ALPHABETS)
    if kind == "iban":
        return text[:2] + _same_format(text[2:], key)
    if kind == "card":
        digits = re.sub(r"\D", "", text)
        body = _same_format(digits[1:-1], key)
        last = (int(digits[-1]) - _check_digit(digits[:-1]) + _check_digit(digits[0] + body)) % 10
        new = iter(digits[0] + body + str(last))
        return re.sub(r"\d", lambda _: next(new), text)
    if kind == "phone" and text[0] == "+":
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d", text)[0]
        return code + _same_format(text[len(code) :], key)
    if kind == "email":
        local, domain = text.rsplit("@", 1)
        host, end = domain.rsplit(".", 1)
        return f"{_same_format(local, key)}@{_same_format(host, key)}.{end}"
    if kind == "name":
        return " ".join(part if part in PARTICLES else _given_name(part, key) for part in text.split(" "))
    return _same_format(text, key)


def _given_name(name: str, key: bytes) -> str:
    for names in GIVEN_NAMES.values():
        if name in names:
            return names[_shift(names.index(name), len(names), key)]
    other = _same_format(name, key)
    while any(other in names for names in GIVEN_NAMES.values()):
        other = _same_format(other, key)
    return other


def _find_names(text: str) -> list[tuple[int, int, str]]:
    """Names after a title or with a given name, and every other mention of their words.

    A name goes on up to the next title, or up to a given name after a surname. Surnames after
    the first are words that the text does not also write in lower case.
    """
    found, known, at, plain = [], set(), 0, None
    while m := NAME_PATTERN.search(text, at):
        at = m.end()
        titled = m[1] in TITLES
        if m.start() and text[m.start() - 1].isalnum() or m[2] and not titled:
            continue
        words, surnames = [], 0
        while n := NEXT_NAME.match(text, at):
            word = n[1]
            if word in TITLES or word[0].islower() or surnames and word in ALL_GIVEN:
                break
            if surnames:
                plain = plain or set(text.split(" ")[1:-1])
                if word.lower() in plain and word.lower() != word:
                    break
            surnames += word not in ALL_GIVEN
            words.append(word)
            at = n.end()
        if words:
            found.append((m.end() + 1 if titled else m.start(), at, "name"))
            known.update(words if titled else [m[1], *words])
    for m in WORD.finditer(text) if known else ():
        if m[0] in known:
            found.append((*m.span(), "name"))
        elif m[0][-1] == "s" and m[0][:-1] in known:  # genitive
            found.append((m.start(), m.end() - 1, "name"))
    return found


def find_entities(text: str | None) -> list[tuple[int, int, str]]:
    """(begin, end, kind) of the personal data in a whole text, in order and without overlap."""
    if not text:
        return []
    found = []
    if "@" in text:
        found += [(*m.span("email"), "email") for m in EMAIL_PATTERN.finditer(text)]
    for m in DIGIT_PATTERN.finditer(text) if HAS_DIGIT.search(text) or "AKIA" in text or "ASIA" in text else ():
        kind = next(k for k in ("ip", "key", "hex", "iban", "card", "ssn", "phone") if m[k])
        found.append((*m.span(kind), kind))
    if HAS_DIGIT.search(text):
        found += [(*m.span(), "phone") for m in PHONE_PATTERN.finditer(text)]
        for m in CARD_PATTERN.finditer(text):
            digits = re.sub(r"\D", "", m[0])
            if int(digits[-1]) == _check_digit(digits[:-1]):
                found.append((*m.span(), "card"))
    found += _find_names(text)
    out: list[tuple[int, int, str]] = []
    for begin, end, kind in sorted(found, key=lambda f: (f[0], -f[1])):
        if not out or begin >= out[-1][1]:
            out.append((begin, end, kind))
    return out


def surrogate_collisions(docs: DataFrame, key: bytes) -> int:
    """How many surrogates stand for more than one original."""

    def run(batches):
        for batch in batches:
            pairs = {
                (text[a:b], surrogate(kind, text[a:b], key))
                for text in batch["text"].to_pylist() for a, b, kind in find_entities(text)
            }
            old, new = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(old, pa.string()), pa.array(new, pa.string())], ["old", "new"])

    pairs = docs.select("text").mapInArrow(run, "old string, new string").distinct()
    return pairs.groupBy("new").count().where("count > 1").count()


def replace_personal_data(docs: DataFrame, key: str | None = None, entities: str = "entities", tries: int = 5) -> DataFrame:
    """Replace personal data in ``text`` and add ``entities`` (kind, begin, end, surrogate).

    Whoever has ``key`` can turn surrogates back into what they stand for. Without one, a random key
    is drawn that is never stored, so that nobody can; pass one, from where secrets are kept, only if
    several runs have to give the same surrogates.

    All columns and rows stay; positions are those in the new text. Before that, all entities of
    the corpus are checked for collisions; a key that has some is replaced by one derived from
    it. Null and empty texts have no entities. ``entities`` names the new column, which replaces
    one of that name.
    """
    docs, key = docs.drop(entities), key or secrets.token_hex(32)
    keys = (blake2b(f"{key} {i}".encode(), digest_size=32).digest() for i in range(tries))
    chosen = next((k for k in keys if not surrogate_collisions(docs, k)), None)
    if chosen is None:
        raise ValueError("no key without collisions was found")

    def run(batches):
        for batch in batches:
            texts, replaced = [], []
            for text in batch["text"].to_pylist():
                parts, own, last, size = [], [], 0, 0
                for a, b, kind in find_entities(text):
                    new = surrogate(kind, text[a:b], chosen)
                    parts += [text[last:a], new]
                    size += a - last + len(new)
                    own.append({"kind": kind, "begin": size - len(new), "end": size, "surrogate": new})
                    last = b
                texts.append("".join([*parts, text[last:]]) if own else text)
                replaced.append(own)
            at = batch.schema.get_field_index("text")
            columns = [*batch.columns, pa.array(replaced, found)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, entities])

    found = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32()), ("surrogate", pa.string())]))
    return docs.mapInArrow(run, StructType([*docs.schema, StructField(entities, ENTITIES)]))


def documents_with_surrogates(spark, tables_dir: str) -> DataFrame:
    """All documents with their personal data replaced, and what was replaced where."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return replace_personal_data(docs.select("doc_id", "text"))
