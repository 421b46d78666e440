"""Replace personal data by format-preserving pseudonyms.

A value is read as a number in the set of all values of its format, moved to
another place of that set by a keyed Feistel permutation, and written back. So
a card number stays a valid card number, a date a date, and equal values get
equal pseudonyms in every document, while only the key's owner can undo them.
Numbers that fail their check, such as a sixteen-digit count, are left alone.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.sources.tables import read_source

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()
KEY_SETTING = "shelfline.pseudonyms.key"

PATTERN = re.compile(r"""
  (?P<email>(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)
| (?P<secret>(?<=["'])(?=[^"']*[0-9])[A-Za-z0-9_-]{20,128}(?=["']))
| (?P<iban>(?<!\w)[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w))
| (?P<ip>(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9]))
| (?P<date>(?<![\w/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[/.][0-9]{2}[/.][0-9]{4})(?![\w/-]))
| (?P<phone>(?<![\w.])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,3}
                     |(?:\([0-9]{3}\)[ ]?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})(?!\w))
| (?P<ssn>(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))
| (?P<card>(?<![\w.])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?!\w))
""", re.VERBOSE)


def permute(number: int, size: int, key: bytes) -> int:
    """Another place for ``number`` among 0 to ``size`` - 1, one to one for a given key."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = number >> half, number & mask
        for turn in range(ROUNDS):
            mixed = hashlib.blake2b(right.to_bytes(64, "big"), key=key, salt=bytes([turn])).digest()
            left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
        number = left << half | right
        if number < size:  # otherwise walk on until the set is reached again
            return number


def _letters_and_digits(value: str, key: bytes, valid: Callable[[str], bool] = lambda v: True, hexadecimal: bool = False) -> str:
    """Permute the ASCII letters and digits of a value; case and all other characters stay."""
    def digit(c: str) -> tuple[int, int] | None:
        if not c.isascii() or not c.isalnum():
            return None
        if hexadecimal:
            return int(c, 16), 16
        return (int(c), 10) if c.isdigit() else (ord(c.lower()) - 97, 26)

    places = [digit(c) for c in value]
    number, size = 0, 1
    for place in filter(None, places):
        number, size = number * place[1] + place[0], size * place[1]
    while True:
        number = rest = permute(number, size, key)
        out = []
        for c, place in zip(reversed(value), reversed(places)):
            if place:
                rest, at = divmod(rest, place[1])
                new = "0123456789abcdef"[at] if place[1] < 26 else chr(97 + at)
                c = new.upper() if c.isupper() or hexadecimal and value.isupper() else new
            out.append(c)
        if valid(new := "".join(reversed(out))):
            return new


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _card(value: str, key: bytes) -> str | None:
    digits = re.sub("[ -]", "", value)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    new = _letters_and_digits(value[:-1], key)
    return new + luhn_digit(re.sub("[ -]", "", new))


def _iban(value: str, key: bytes) -> str | None:
    def rest(country: str, check: str, account: str) -> int:
        return int("".join(str(int(c, 36)) for c in account.replace(" ", "") + country + check)) % 97

    country, check, account = value[:2], value[2:4], value[4:]
    if rest(country, check, account) != 1:
        return None
    account = _letters_and_digits(account, key)
    return f"{country}{98 - rest(country, '00', account):02d}{account}"


def _ip(value: str, key: bytes) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key).to_bytes(4, "big")))


def _date(value: str, key: bytes) -> str | None:
    form = "%Y-%m-%d" if value[4] == "-" else f"%d{value[2]}%m{value[5]}%Y"
    try:
        day = datetime.datetime.strptime(value, form).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    moved = datetime.date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key))
    return moved.strftime(form)


def _ssn(value: str, key: bytes) -> str | None:
    def valid(v: str) -> bool:
        return v[:3] not in ("000", "666") and v[0] != "9" and v[4:6] != "00" and v[7:] != "0000"

    return _letters_and_digits(value, key, valid) if valid(value) else None


def _phone(value: str, key: bytes) -> str:
    # The country code is part of the format.
    code = re.match(r"\+[0-9]+(?=[ .(-])|\+[0-9]|", value)[0]
    return code + _letters_and_digits(value[len(code):], key)


def _email(value: str, key: bytes) -> str:
    name, dot, top = value.rpartition(".")
    return _letters_and_digits(name, key) + dot + top


def _secret(value: str, key: bytes) -> str:
    return _letters_and_digits(value, key, hexadecimal=bool(re.fullmatch("[0-9a-f]+|[0-9A-F]+", value)))


_KINDS = {"email": _email, "secret": _secret, "iban": _iban, "ip": _ip, "date": _date, "phone": _phone, "ssn": _ssn, "card": _card}


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with pseudonyms, and how many there are."""
    replaced = 0

    def swap(match: re.Match) -> str:
        nonlocal replaced
        kind, value = match.lastgroup, match[0]
        new = _KINDS[kind](value, hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest())
        replaced += new is not None
        return value if new is None else new

    return PATTERN.sub(swap, text), replaced


def with_pseudonyms(docs: DataFrame, key: str, *, text: str = "text", count: str = "replaced") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and their number in ``count``.

    Texts without a digit or ``@`` hold nothing to replace and never leave the
    JVM. Null stays null and counts 0. All other columns stay as they are, but
    for one named like ``count``, which is replaced. ``key`` has 1 to 64 bytes.
    """
    secret = key.encode()
    if not 1 <= len(secret) <= 64:
        raise ValueError("the key must have 1 to 64 bytes")

    @F.pandas_udf("text string, replaced int")
    def swap(texts: pd.Series) -> pd.DataFrame:
        found = [(None, 0) if t is None else pseudonymise(t, secret) for t in texts]
        return pd.DataFrame(found, columns=["text", "replaced"])

    new = swap(F.when(F.col(text).rlike("[0-9@]"), F.col(text)))
    columns: list[Column] = [F.coalesce("_new.text", F.col(text)).alias(text) if c == text else F.col(f"`{c}`")
                             for c in docs.columns if c != count]
    return docs.withColumn("_new", new).select(*columns, F.coalesce("_new.replaced", F.lit(0)).alias(count))


def session_key(spark: SparkSession) -> str:
    """The key in the session's settings; the fallback only links values, it hides nothing."""
    return spark.conf.get(KEY_SETTING, "shelfline")


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms for personal data."""
    return with_pseudonyms(read_source(spark, folder, "documents"), session_key(spark)).select("doc_id", "text", "replaced")
