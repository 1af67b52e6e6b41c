"""Replacement of personal data by surrogates of the same kind.

Mail addresses, phone, card and network numbers, passwords and names are found
by their form; a name found once is also replaced where the text has only a part
of it. Each gets a surrogate that a secret key and the value determine,
so that one person or address is the same surrogate everywhere. Digits turn into
digits, vowels into vowels and letters into letters of the same script; given
names into given names of the same gender. All different values of the corpus
are then checked: where two got one surrogate, or one that is a real value, all
but the first draw again until every surrogate stands for one value.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.storage import row_key, stored
from warestar.llm.texts import pieces

#: Given names by script and gender. A surrogate comes from the same row.
GIVEN_NAMES = {
    "latin female": "Anna Carmen Charlotte Claire Elena Emily Emma Hannah Isabel Julia Laura Lucia Maria Marie Olivia Paula Sarah Sophie "
                    "Alice Amanda Amy Andrea Angela Anne Barbara Beatriz Birgit Camille Caroline Catherine Chloe Christina Christine Claudia "
                    "Cristina Deborah Diana Donna Dorothy Elizabeth Eva Fatima Frieda Greta Heather Heidi Helen Ingrid Jane Janet Jennifer Jessica "
                    "Joan Juliette Karen Katharina Katherine Kathleen Kimberly Lea Lena Linda Lisa Louise Manon Margaret Martha Mary Megan "
                    "Melissa Mia Michelle Monika Nancy Nathalie Nicole Patricia Petra Pilar Priya Rachel Rebecca Rosa Ruth Sabine Sandra Sharon "
                    "Silvia Stephanie Susan Susanne Teresa Ursula Valentina Valerie Yasmin Zoe",
    "latin male": "Carlos Daniel David Felix Henri James Javier John Jonas Jules Louis Lukas Manuel Michael Pablo Paul Thomas William "
                  "Adam Ahmed Alan Albert Alejandro Alexander Andreas Andrew Anthony Antoine Antonio Arthur Benjamin Bernd Brian Charles "
                  "Christopher Diego Donald Edward Emil Eric Etienne Fernando Francisco Frank Gary George Gregory Hans Harry Heinrich Henry Hugo "
                  "Jack Jacob Jason Jean Jeffrey Jeremy Jorge Jose Joseph Joshua Juan Kenneth Kevin Klaus Larry Leon Luca Luis Marco Mario Mark "
                  "Martin Matthew Maximilian Miguel Mohammed Nathan Nicholas Nicolas Oliver Oscar Patrick Pedro Peter Philip Pierre Rafael Raymond "
                  "Richard Robert Ronald Ryan Samuel Scott Sebastian Simon Stefan Stephen Steven Theo Timothy Tobias Victor Vincent Walter Wolfgang",
    "cyrillic female": "Анна Вера Дарья Елена Ирина Мария Наталья Ольга Софья Татьяна",
    "cyrillic male": "Александр Борис Виктор Дмитрий Иван Михаил Николай Олег Пётр Сергей",
}
ROWS = {name: row.split() for row in GIVEN_NAMES.values() for name in row.split()}
TITLES = set("Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split())
#: Words of a name after its title, at most.
NAME_WORDS = 4

UPPER, LOWER = "[A-ZÀ-ÖØ-ÞА-ЯЁ]", "[a-zà-öø-ÿа-яё]"
NAME = rf"{UPPER}(?:{LOWER}*['’]?{UPPER})?{LOWER}+"
MAIL = re.compile(r"[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
SECRET = re.compile(r"(?i)\b(?:password|passwd|pwd|token|secret|api[_-]?key)\b[\"']?\s*[=:]\s*[\"']?([^\s\"',;]{6,})")
NUMBER = re.compile(r"(?<![\w.])(?:\+\d|\(\d|\d)[\d ().-]{5,20}\d(?![\w])")
ADDRESS = re.compile(r"\d{1,3}(?:\.\d{1,3}){3}")
DOTTED = re.compile(r"(?!\d{1,3}(?:\.\d{3})+$)\d{1,4}(?:\.\d{2,4}){2,4}")
#: Capitalised words in a row, with initials and the small words of family names between them.
CAPITALISED = re.compile(rf"\b{NAME}\b(?:(?:-|\.?(?: {UPPER}\.)* (?:(?:d[aeiu]|del|der|la|van|von) )*){NAME}\b)+")
WORD = re.compile(rf"{NAME}\b")

#: Characters that stand in for one another.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
ALPHABET_OF = {c: a for a in ALPHABETS for c in a}
HEX = "0123456789abcdef"
#: After so many draws that were taken, a surrogate grows by a letter: a short name has few of its own length.
DRAWS_BY_LENGTH = 8


def alphabet_of(c: str) -> str | None:
    """Characters that may replace a letter or digit; accented letters count as their plain ones, and others as consonants."""
    return ALPHABET_OF.get(c.lower()) or ALPHABET_OF.get(unicodedata.normalize("NFD", c.lower())[0]) or (ALPHABETS[2] if c.isalnum() else None)


def names(text: str) -> list[tuple[int, int]]:
    """Places of the words of names that follow a title or begin with a known given name."""
    found = []
    for row in CAPITALISED.finditer(text):
        words = [m.span() for m in WORD.finditer(text, *row.span())]
        left, titled = 0, False
        for k, (start, end) in enumerate(words):
            word = text[start:end]
            if k and not titled and text[words[k - 1][1]] == ".":
                left = 0  # a new sentence
            titled = word in TITLES
            if titled:
                left = NAME_WORDS
            elif left or word in ROWS and k + 1 < len(words) and text[end] != ".":
                left = (left or NAME_WORDS) - 1
                found.append((start, end))
    return found


def find(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each entity, in order and apart."""
    found = []
    if "@" in text:
        found += [(*m.span(), "mail") for m in MAIL.finditer(text)]
    found += [(*m.span(1), "secret") for m in SECRET.finditer(text) if any(c.isalnum() for c in m[1])]  # no masked ones
    for m in NUMBER.finditer(text):
        value, digits = m.group(), sum(c.isdigit() for c in m.group())
        if ADDRESS.fullmatch(value):
            if all(int(x) < 256 for x in value.split(".")):
                found.append((*m.span(), "address"))
        elif 13 <= digits <= 19 and luhn(value):
            found.append((*m.span(), "card"))
        elif value[0] in "+(" and 8 <= digits <= 15 or 9 <= digits <= 12 and (re.search(r"\d[ ()-]+\d", value) or DOTTED.fullmatch(value)):
            found.append((*m.span(), "phone"))
    known = {text[a:b] for a, b in names(text)}
    if known:
        parts = "|".join(re.escape(x) for x in sorted(known | {x.upper() for x in known}, key=len, reverse=True))
        found += [(*m.span(), "given" if m.group().capitalize() in ROWS else "family") for m in re.finditer(rf"\b(?:{parts})\b", text)]
    out, end = [], 0
    for entity in sorted(found, key=lambda x: (x[0], -x[1])):  # a mail address before a name that it begins with
        if entity[0] >= end:
            out.append(entity)
            end = entity[1]
    return out


def luhn(number: str) -> bool:
    """Whether the last digit of a card number is the check digit of the others."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def surrogate(value: str, kind: str, key: bytes, attempt: int = 0) -> str:
    """The surrogate of a value; capital letters, punctuation and, unless many are taken, lengths stay as they are."""
    if kind == "given":  # a shifted order of the row: different names stay different
        row = ROWS[value.capitalize()]
        shift = 1 + int.from_bytes(hmac.digest(key, row[0].encode(), "sha256")[:4], "big") % (len(row) - 1)
        new = row[(row.index(value.capitalize()) + shift) % len(row)]
        return new.upper() if value.isupper() else new
    seed = hmac.digest(key, f"{kind}:{attempt}:{value.lower()}".encode(), "sha256")
    stream = hashlib.shake_256(seed).digest(2 * len(value))
    draws = [int.from_bytes(stream[2 * k:2 * k + 2], "big") for k in range(len(value))]
    if kind == "address":
        return ".".join(str(1 + d % 254) for d in draws[:4])
    keep = set()
    if kind == "mail":
        keep = set(range(value.rindex("."), len(value)))
    elif kind == "phone" and value[0] == "+":
        keep = {1}
    elif kind == "card":
        keep = {0}
    elif kind == "family" and "а" <= value[-1] <= "я":
        keep = {len(value) - 1}  # the ending bears the gender
    own = HEX if kind == "secret" and set(value) <= set(HEX) else None
    out = []
    for k, c in enumerate(value):
        alphabet = own or alphabet_of(c)
        new = c if k in keep or not alphabet else alphabet[draws[k] % len(alphabet)]
        out.append(new.upper() if c.isupper() else new)
    end = value.index("@") if kind == "mail" else len(value) - (len(value) - 1 in keep)
    grown = hashlib.shake_256(seed + b"+").digest(attempt // DRAWS_BY_LENGTH)
    more = ALPHABETS[3] + ALPHABETS[4] if "а" <= value[0].lower() <= "я" else ALPHABETS[0] if value[-1].isdigit() else ALPHABETS[1] + ALPHABETS[2]
    out[end:end] = [more[d % len(more)] for d in grown]
    made = "".join(out)
    if kind == "card":
        made = next(made[:-1] + d for d in "0123456789" if luhn(made[:-1] + d))
    return made


def _entities(key: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows = []
            for doc, text in zip(piece.rows.column("row_key").to_pylist(), piece.rows.column("text").to_pylist(), strict=True):
                values = {(kind, text[a:b].lower()) for a, b, kind in find(text or "") if kind != "given"}
                rows += [(doc, kind, value, surrogate(value, kind, key)) for kind, value in values]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] + 3 * [pa.string()], strict=True)],
                                             ["row_key", "kind", "value", "surrogate"])
    return run


def redrawn(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, attempt) of the values whose first surrogate was taken, with the attempt that gave them their own."""
    again = F.udf(lambda value, kind, attempt: surrogate(value, kind, key, attempt), "string")
    values = stored(entities.select("kind", "value", "surrogate").distinct().withColumn("attempt", F.lit(0)), "values")
    real = values.select("kind", F.col("value").alias("surrogate"))
    settled, open_values = None, values
    while True:
        taken = open_values.withColumn("fresh", F.lit(1))
        if settled is not None:
            taken = taken.unionByName(settled.withColumn("fresh", F.lit(0)))
        owners = taken.groupBy("kind", "surrogate").agg(F.min(F.struct("fresh", "value")).alias("owner"), F.count("*").alias("n")).where("n > 1")
        clash = open_values.join(owners, ["kind", "surrogate"]).where("value != owner.value").select("kind", "value", "surrogate", "attempt")
        clash = clash.union(open_values.join(real, ["kind", "surrogate"], "left_semi").select("kind", "value", "surrogate", "attempt")).distinct()
        clash = stored(clash, "clashes")
        fine = open_values.join(clash, ["kind", "value"], "left_anti")
        settled = fine if settled is None else stored(settled.unionByName(fine), "settled")
        if clash.isEmpty():
            return settled.where("attempt > 0").select("kind", "value", "attempt")
        open_values = stored(clash.withColumn("attempt", F.col("attempt") + 1).withColumn("surrogate", again("value", "kind", "attempt")), "redrawn")


def with_capitals_of(value: str, new: str) -> str:
    """The surrogate with capital letters where the value has them; what it is longer by goes with the value's last letter."""
    return "".join(n.upper() if value[min(k, len(value) - 1)].isupper() else n for k, n in enumerate(new))


def _replace(key: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts, counts = [], []
            for text, others in zip(piece.rows.column("text").to_pylist(), piece.rows.column("others").to_pylist(), strict=True):
                attempts = {(x["kind"], x["value"]): x["attempt"] for x in others or ()}
                out, at, found = [], 0, find(text or "")
                for a, b, kind in found:
                    value = text[a:b]
                    new = surrogate(value if kind == "given" else value.lower(), kind, key, attempts.get((kind, value.lower()), 0))
                    out += [text[at:a], new if kind == "given" else with_capitals_of(value, new)]
                    at = b
                texts.append("".join(out) + text[at:] if found else text)
                counts.append(len(found))
            yield pa.RecordBatch.from_arrays([piece.rows.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                             ["doc_id", "text", "n_replaced"])
    return run


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """(doc_id, text, n_replaced): every text with its personal data replaced; texts without any, and nulls, as they are."""
    keyed = docs.select("doc_id", "text", row_key().alias("row_key"))
    entities = stored(keyed.mapInArrow(_entities(key), "row_key long, kind string, value string, surrogate string"), "entities")
    others = entities.join(redrawn(entities, key), ["kind", "value"]).groupBy("row_key").agg(
        F.collect_set(F.struct("kind", "value", "attempt")).alias("others"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(others, "row_key", "left").mapInArrow(_replace(key), f"doc_id {kind}, text string, n_replaced long")


def private_documents(spark: SparkSession, sf_dir: str, key: bytes = b"documents") -> DataFrame:
    """Every document with surrogates for the personal data in it. Set a secret key where the result is shared."""
    return with_surrogates(spark.read.parquet(f"{sf_dir}/documents.parquet"), key)
