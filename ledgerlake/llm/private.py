"""Personal data replaced by format-preserving pseudonyms.

Validated card, account, phone and social security numbers, addresses, dates and secrets
are permuted within their own format by a keyed Feistel cipher. Equal values become equal
pseudonyms in every document, so records stay linked; without the key they can't be
turned back.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections import Counter
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import corpus_table

ROUNDS = 8
BLOCK = 64  # characters permuted together; longer values go block by block
KINDS = ["email", "secret", "iban", "ip", "date", "ssn", "phone", "card"]
# Shapes are tried in this order at each place; `_valid` then decides.
PATTERN = re.compile(r"""
  (?P<email>(?<![\w.%+-])[\w.%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})
| (?P<secret>(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk[-_][A-Za-z0-9_-]{20,}|(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{32,128})(?![A-Za-z0-9]))
| (?P<iban>(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))
| (?P<ip>(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9]))
| (?P<date>(?<![0-9/-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[/.][0-9]{2}[/.][0-9]{4})(?![0-9/-]))
| (?P<ssn>(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-]))
| (?P<phone>(?<![0-9+(])(?:\+[0-9]{1,3}[\ .-]?)?(?:\([0-9]{2,4}\)[\ .-]?|[0-9]{3}[\ .-])[0-9]{3}[\ .-][0-9]{4}(?![0-9])|(?<![0-9+])\+[0-9]{1,3}(?:[\ .-]?[0-9]{2,4}){3,4}(?![0-9]))
| (?P<card>(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\ -][0-9]{4}){3})(?![0-9]))
""", re.VERBOSE)
# Each value has a digit, an @ or the start of a key.
CANDIDATE = re.compile(r"[0-9@]|AKIA|gh[pousr]_|sk[-_]")
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
FIRST_DAY, DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # 1900 to 2099


class Pseudonyms:
    """A keyed permutation for each kind of value and each format."""

    def __init__(self, key: bytes):
        self.key = key
        self.of = lru_cache(maxsize=100_000)(self._of)

    def permute(self, value: int, size: int, tweak: str) -> int:
        """A keyed permutation of 0 .. size - 1: a Feistel network on a slightly larger
        square, repeated until the result falls inside."""
        if size < 2:
            return value
        side = isqrt(size - 1) + 1
        while True:
            left, right = divmod(value, side)
            for turn in range(ROUNDS):
                seed = hashlib.blake2b(f"{tweak}|{size}|{turn}|{right}".encode(), key=self.key, digest_size=32).digest()
                left, right = right, (left + int.from_bytes(seed, "big")) % side
            value = left * side + right
            if value < size:
                return value

    def text(self, value: str, tweak: str) -> str:
        """Each ASCII letter or digit becomes another of its kind; other characters stay."""
        return "".join(self._block(value[at:at + BLOCK], f"{tweak}{at or ''}") for at in range(0, len(value), BLOCK))

    def _block(self, value: str, tweak: str) -> str:
        kinds = [next((a for a in ALPHABETS if c in a), None) for c in value]
        number, size = 0, 1
        for c, kind in zip(value, kinds):
            if kind:
                number, size = number * len(kind) + kind.index(c), size * len(kind)
        number, out = self.permute(number, size, tweak), []
        for c, kind in zip(reversed(value), reversed(kinds)):
            if kind:
                number, place = divmod(number, len(kind))
                c = kind[place]
            out.append(c)
        return "".join(reversed(out))

    def _of(self, kind: str, value: str) -> str:
        if kind == "email":
            name, domain = value.rsplit("@", 1)
            host, end = domain.rsplit(".", 1)
            return self.text(_plain_letters(name.lower()), "name") + "@" + self.text(host.lower(), "host") + "." + end
        if kind == "secret":
            if re.fullmatch(r"[0-9a-f]+", value):
                return f"{self.permute(int(value, 16), 16 ** len(value), kind):0{len(value)}x}"
            start = re.match(r"AKIA|gh._|sk.", value)[0]
            return start + self.text(value[len(start):], kind)
        if kind == "ip":
            number = int.from_bytes(bytes(map(int, value.split("."))), "big")
            return ".".join(map(str, self.permute(number, 2**32, kind).to_bytes(4, "big")))
        if kind == "date":
            day = datetime.date.fromordinal(FIRST_DAY + self.permute(_date(value).toordinal() - FIRST_DAY, DAYS, kind))
            if value[4] == "-":
                return day.isoformat()
            first, second = (day.month, day.day) if _month_first(value) else (day.day, day.month)
            return value[2].join([f"{first:02}", f"{second:02}", f"{day.year}"])
        if kind == "iban":
            plain = value.replace(" ", "")
            body = self.text(plain[4:], kind)
            return _fill(value, plain[:2] + f"{98 - _mod97(body + plain[:2] + '00'):02}" + body)
        digits = re.sub("[^0-9]", "", value)
        if kind == "card":
            body = self.text(digits[:-1], kind)
            return _fill(value, f"{body}{_luhn(body)}")
        if kind == "ssn":
            while True:
                digits = self.text(digits, kind)
                if _ssn(digits):
                    return _fill(value, digits)
        # A phone keeps its country code; the last ten digits are the same however it is written.
        return _fill(value, digits[:-10] + self.text(digits[-10:], kind))


def _plain_letters(name: str) -> str:
    """Letters outside ASCII would survive the permutation, so they become ASCII first."""
    return "".join(c if c.isascii() else ALPHABETS[1][ord(c) % 26] for c in name)


def _fill(shape: str, characters: str) -> str:
    """Put `characters` where `shape` has letters and digits."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in shape)


def _luhn(body: str) -> int:
    """The check digit of a card number without its last digit."""
    doubled = [2 * int(d) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(body))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _mod97(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text)) % 97


def _month_first(value: str) -> bool:
    """Whether a date such as 12/31/2024 can't start with its day."""
    return int(value[3:5]) > 12


def _date(value: str) -> datetime.date | None:
    try:
        if value[4] == "-":
            return datetime.date.fromisoformat(value)
        first, second, year = int(value[:2]), int(value[3:5]), int(value[6:])
        return datetime.date(year, first, second) if _month_first(value) else datetime.date(year, second, first)
    except ValueError:
        return None


def _ssn(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def _valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(part) < 256 for part in value.split("."))
    if kind == "date":
        day = _date(value)
        return day is not None and 0 <= day.toordinal() - FIRST_DAY < DAYS
    if kind == "iban":
        plain = value.replace(" ", "")
        return 15 <= len(plain) <= 34 and _mod97(plain[4:] + plain[:4]) == 1
    if kind == "card":
        digits = re.sub("[^0-9]", "", value)
        return _luhn(digits[:-1]) == int(digits[-1])
    return kind != "ssn" or _ssn(value.replace("-", ""))


def replace_private(text: str, pseudonyms: Pseudonyms) -> tuple[str, Counter]:
    """The text with pseudonyms, and how many values of each kind it had."""
    found: Counter = Counter()
    parts, done, at = [], 0, 0
    while match := PATTERN.search(text, at):
        kind, value = match.lastgroup, match[0]
        if not _valid(kind, value):
            at = match.start() + 1  # a valid value may begin within an invalid one
            continue
        found[kind] += 1
        parts += text[done:match.start()], pseudonyms.of(kind, value)
        done = at = match.end()
    return "".join(parts) + text[done:], found


def pseudonymised(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, one count per kind of value replaced).

    Numbers of 13 to 19 digits are cards only if their check digit is right; others, such as
    order numbers and timestamps, stay. Null texts stay null with counts of 0; repeated rows
    give repeated results; an empty table gives an empty result. Keep `key` secret and
    unchanged while documents must stay linked."""
    def run(batches):
        pseudonyms = Pseudonyms(hashlib.blake2b(key.encode()).digest())
        for batch in batches:
            texts, counts = [], []
            for text in batch.column(1):
                text, found = text.as_py(), Counter()
                if text and CANDIDATE.search(text):
                    # Values never span lines, and most lines have none.
                    lines = text.split("\n")
                    for i, line in enumerate(lines):
                        if CANDIDATE.search(line):
                            lines[i], more = replace_private(line, pseudonyms)
                            found += more
                    text = "\n".join(lines)
                texts.append(text)
                counts.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), *(pa.array([c[k] for c in counts], pa.int64()) for k in KINDS)],
                ["doc_id", "text", *(f"n_{k}" for k in KINDS)])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, text string, " + ", ".join(f"n_{k} long" for k in KINDS))


def private_documents(spark: SparkSession, folder: str, key: str = "change this key") -> DataFrame:
    """The whole document table with its personal data replaced."""
    return pseudonymised(corpus_table(spark, folder, "documents"), key)
