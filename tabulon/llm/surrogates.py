"""Replace personal data and secrets in texts by keyed surrogates of the same form.

A surrogate keeps what the entity looks like: length, punctuation, letter case,
vowels and consonants, the network and check digit of a card, the country of an
account or phone number, the gender and script of a given name.  It is the next
value in a secret order of all values of that form.  That order is a permutation,
so equal entities get equal surrogates in every document, different entities get
different ones, and none keeps its value; no table of entities is needed.
"""

from __future__ import annotations

import hashlib
import os
import re
import secrets
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.given_names import GIVEN
from tabulon.session import ship_package

EMAIL = re.compile(r"(?<![\w.+-])[A-Za-z0-9][\w.%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}(?![\w-])")
SECRET = re.compile(r"(?i:password|passwd|secret|token|api[_-]?key)[\"']?\s*[:=]\s*[\"']?([A-Za-z0-9+/_-]{8,})|\b((?:AKIA|ASIA)[A-Z0-9]{16})\b")
NUMBER = re.compile(
    r"(?<![\w.])(?:(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)"
    r"|(?P<ip>(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]))(?!\.[0-9])"
    r"|(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})"
    r"|(?P<card>[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7})"
    r"|(?P<phone>\+[0-9]{1,3}(?:[ ().-]{0,2}[0-9]){6,12}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}))(?!\w)"
)
_PLACE = {name: (kind, i) for kind, names in GIVEN.items() for i, name in enumerate(names)}
_LETTERS = [chr(c) for c in (*range(0x41, 0x530), *range(0x1E00, 0x1F00))]
_UPPER, _LOWER = "".join(filter(str.isupper, _LETTERS)), "".join(filter(str.islower, _LETTERS)) + "\u0300-\u036f"
#: A capitalised word, also one such as O'Brien or McDonald.
_CAPITAL = rf"[{_UPPER}](?:['’]?[{_UPPER}])?[{_LOWER}]+(?:['’]?[{_UPPER}][{_LOWER}]+)*(?![^\W_])"
#: After a given name, these make the name of a place.
PLACES = "Station|Street|Road|Avenue|Airport|University|Hospital|College|Bridge|Square|Island|County"
#: Words that link the parts of a name and stay, and capitalised words that end one.
PARTICLES = set("de del della der den di da do dos das du des la las los le van von vom zu zur zum ter ten af av el al bin ibn bint ben y".split())
_LINK = rf"(?:(?:{'|'.join(sorted(PARTICLES))})[^\S\r\n]+|[dl]['’]|[ae]l-)*(?!(?:The|And|Or|Of|In|On|At|By|For|From|With|To|Is|Was|Has|Had|But|Who|Und|Et|И|{PLACES})\b)"
_FAMILY = rf"(?:[{_UPPER}]\.\s?)*{_LINK}{{}}(?:-{_CAPITAL})*"
NAME_WORD = re.compile(rf"(?<![^\W_])(?:{_CAPITAL}|[{_UPPER}]+(?![^\W_]))")
_WORD = rf"(?:{_CAPITAL}|[{_UPPER}]{{2,}}(?![^\W_]))"
#: What follows a given name: a family name, and up to three more.
REST = re.compile(rf"(?:-{_CAPITAL})*\s+{_FAMILY.format(_WORD)}(?:[^\S\r\n]+{_FAMILY.format(_CAPITAL)}){{0,3}}")
#: The same in capitals.
REST_UPPER = re.compile(rf"(?:-[{_UPPER}]+)*[^\S\r\n]+(?:[{_UPPER}]\.\s?)*[{_UPPER}]['’]?[{_UPPER}]+(?:-[{_UPPER}]+)*(?![^\W_])")
#: Characters that stand in for one another.
CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "áàâäãåéèêëíìîïóòôöõøúùûü", "ÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕØÚÙÛÜ"]
HEX = ["0123456789", "abcdef", "ABCDEF"]


class Order:
    """A secret order of the integers below any size."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def _walk(self, x: int, size: int, label: str, rounds: range) -> int:
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask, seed = (1 << half) - 1, f"{label}:{size}:".encode()
        while True:
            a, b = x >> half, x & mask
            for r in rounds:
                if rounds.step > 0:
                    a, b = b, a ^ (self._round(seed, r, b) & mask)
                else:
                    a, b = b ^ (self._round(seed, r, a) & mask), a
            x = a << half | b
            if x < size:
                return x

    def _round(self, seed: bytes, r: int, value: int) -> int:
        return int.from_bytes(hashlib.blake2b(seed + b"%d:%d" % (r, value), key=self.key).digest(), "big")

    def next(self, x: int, size: int, label: str) -> int:
        """The value after x; different values have different successors, and none is its own if size > 1."""
        place = self._walk(x, size, label, range(7, -1, -1))
        return self._walk((place + 1) % size, size, label, range(8))


def reshaped(order: Order, text: str, label: str, classes: list[str] = CLASSES) -> str:
    """Another text whose characters belong to the same classes; characters of no class stay."""
    out = []
    for start in range(0, len(text), 64):
        part = text[start : start + 64]
        sets = [next((c for c in classes if x in c), x) for x in part]
        size = value = 0
        for x, own in zip(part, sets):
            size, value = max(size, 1) * len(own), value * len(own) + own.index(x)
        value, new = order.next(value, size, f"{label}:{[classes.index(s) if s in classes else s for s in sets]}"), []
        for own in reversed(sets):
            value, at = divmod(value, len(own))
            new.append(own[at])
        out += reversed(new)
    return "".join(out)


def luhn(digits: str) -> int:
    """The check digit that follows `digits`."""
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def iban_check(country: str, body: str) -> int:
    """The check digits of an account number."""
    return 98 - int("".join(str(int(c, 36)) for c in body + country + "00")) % 97


def with_digits(shape: str, digits: str) -> str:
    """`shape` with its letters and digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c.isalnum() else c for c in shape)


def surrogate_number(order: Order, kind: str, text: str) -> str:
    plain = "".join(c for c in text if c.isalnum())
    if kind == "ip":
        octets = [int(x) for x in text.split(".")]
        value = int.from_bytes(bytes(octets), "big")
        kept = 8 if octets[0] in (0, 10, 127) else 16 if octets[:2] == [192, 168] else 0
        while True:
            size = 1 << (32 - kept)
            value = (value >> (32 - kept) << (32 - kept)) + order.next(value % size, size, f"ip{kept}")
            new = list(value.to_bytes(4, "big"))
            if kept or (new[0] not in (0, 10, 127) and new[:2] != [192, 168]):
                return ".".join(map(str, new))
    if kind == "card":
        off = (int(plain[-1]) - luhn(plain[:-1])) % 10
        body = plain[0] + reshaped(order, plain[1:-1], f"card{off}")
        return with_digits(text, body + str((luhn(body) + off) % 10))
    if kind == "iban":
        body = reshaped(order, plain[4:], "iban" + plain[:2])
        off = int(plain[2:4]) - iban_check(plain[:2], plain[4:])
        return with_digits(text, f"{plain[:2]}{(iban_check(plain[:2], body) + off) % 100:02d}{body}")
    national = plain[-10:] if kind == "phone" else plain
    return with_digits(text, plain[: len(plain) - len(national)] + reshaped(order, national, kind))


def renamed(order: Order, word: str) -> str:
    """The surrogate of one word of a name, the same wherever it stands; only given names become given names."""
    if word in _PLACE:
        kind, at = _PLACE[word]
        return GIVEN[kind][order.next(at, len(GIVEN[kind]), "given" + "".join(kind))]
    if len(word) > 1 and word.isupper():
        return renamed(order, word.capitalize()).upper()
    word = reshaped(order, word, "family")
    while word in _PLACE:
        word = reshaped(order, word, "family")
    return word


def persons(order: Order, text: str) -> Iterator[tuple[int, int, str, str]]:
    """Full names that start with a given name, and each of their words wherever else it stands in the text."""
    known, done, other = set(), 0, cache(lambda word: renamed(order, word))
    plain = lambda word: word.capitalize() if word.isupper() else word
    for m in NAME_WORD.finditer(text):
        if m.start() < done or plain(m[0]) not in _PLACE:
            continue
        if rest := (REST if m[0] in _PLACE else REST_UPPER).match(text, m.end()):
            done, whole = rest.end(), m[0] + rest[0]
            stays = lambda w: w[0].lower() in PARTICLES and w.end() < len(whole)
            known.update(plain(w[0]) for w in NAME_WORD.finditer(whole) if len(w[0]) > 1 and w[0].lower() not in PARTICLES)
            yield m.start(), done, "person", NAME_WORD.sub(lambda w: w[0] if stays(w) else other(w[0]), whole)
    if known:
        for m in NAME_WORD.finditer(text):
            if len(m[0]) > 1 and plain(m[0]) in known:
                yield *m.span(), "person", other(m[0])


def entities(order: Order, text: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, surrogate) of everything found; matches may overlap."""
    if "@" in text:
        for m in EMAIL.finditer(text):
            name, _, domain = m[0].rpartition("@")
            host, _, top = domain.rpartition(".")
            yield *m.span(), "email", f"{reshaped(order, name.lower(), 'email')}@{reshaped(order, host.lower(), 'host')}.{top}"
    if any(d in text for d in "0123456789"):
        for m in SECRET.finditer(text):
            group = 1 if m[1] else 2
            value = m[group]
            kept = 4 if group == 2 else 0
            shape = HEX if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) else CLASSES
            if any(c.isdigit() for c in value):
                yield *m.span(group), "secret", value[:kept] + reshaped(order, value[kept:], "secret", shape)
        for m in NUMBER.finditer(text):
            yield *m.span(), m.lastgroup, surrogate_number(order, m.lastgroup, m[0])
    yield from persons(order, text)


def canonical(kind: str, value: str) -> str:
    """What two spellings of one entity have in common."""
    if kind == "ip":
        return ".".join(str(int(x)) for x in value.split("."))
    if kind == "person":
        return " ".join(value.split())
    plain = value if kind in ("secret", "email") else "".join(c for c in value if c.isalnum())
    return plain[-10:] if kind == "phone" else plain.lower() if kind == "email" else plain


def replaced(order: Order, text: str) -> tuple[str, dict[str, int]]:
    """The text with surrogates, and how many entities of each kind it held.

    Should two entities of a text get one surrogate, the later one moves on to the next free value.
    """
    out, at, counts, used = [], 0, {}, {}
    for start, end, kind, new in sorted(entities(order, text), key=lambda e: (e[0], -e[1])):
        if start < at:
            continue
        own, first = canonical(kind, text[start:end]), new
        while used.setdefault((kind, canonical(kind, new)), own) != own:
            new = reshaped(order, new, "again")
            if new == first:
                break
        out += [text[at:start], new]
        at, counts[kind] = end, counts.get(kind, 0) + 1
    return "".join([*out, text[at:]]) if out else text, counts


def replace_entities(docs: DataFrame, key: str, text_col: str = "text", counts_col: str | None = None) -> DataFrame:
    """`docs` with surrogates in `text_col`; `counts_col`, if named, gets entities by kind (map<string,int>).

    Keep `key` secret: whoever has it can undo the replacement.  Null and empty
    texts stay as they are; every row and other column is returned.
    """
    from pyspark.sql import types as T

    ship_package(docs.sparkSession)
    fields = [f for f in docs.schema if f.name != counts_col]
    if counts_col:
        fields.append(T.StructField(counts_col, T.MapType(T.StringType(), T.IntegerType())))

    def run(batches):
        order = Order(key)
        for batch in batches:
            found = [(None, {}) if t is None else replaced(order, t) for t in batch.column(text_col).to_pylist()]
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != counts_col}
            columns[text_col] = pa.array([t for t, _ in found], pa.string())
            if counts_col:
                columns[counts_col] = pa.array([list(c.items()) for _, c in found], pa.map_(pa.string(), pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(run, T.StructType(fields))


def secret_key() -> str:
    """The environment variable SURROGATE_KEY; where it is unset, a random key that nobody keeps.

    Surrogates of a random key cannot be undone, and differ from run to run.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def private_documents(spark: SparkSession, tables: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates for its entities, and the number replaced; `key` is `secret_key()` by default."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = replace_entities(docs, key or secret_key(), counts_col="entities")
    return found.withColumn("n_entities", F.aggregate(F.map_values("entities"), F.lit(0), lambda a, x: a + x).cast("long"))
