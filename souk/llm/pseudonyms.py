"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A keyed Feistel network permutes all values of a format among themselves. So a
value has the same pseudonym in every document, two values never share one,
and a pseudonym passes the checks that its original passes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame

from souk.llm.batches import small_batches

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), 73_049
"""Dates from 1900 to 2099."""

IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
}
"""Countries by the length of their account numbers."""

IBAN = "|".join(rf"(?:{countries.replace(' ', '|')})\d\d(?:[ ]?[A-Z0-9]){{{n - 4}}}" for n, countries in IBAN_LENGTHS.items())

NUMBERS = re.compile(
    r"(?<![\w.+/-])(?:"
    rf"(?P<iban>(?=[A-Z][A-Z]\d\d)(?:{IBAN}))"
    r"|(?P<ip>\d{1,3}(?:\.\d{1,3}){3})"
    r"|(?P<iso>\d{4}-\d\d-\d\d)"
    r"|(?P<dmy>\d\d(?P<sep>[./])\d\d(?P=sep)\d{4})"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})"
    r"|(?P<pairs>0\d(?:[ .-]?\d\d){4})"
    r"|(?P<card>\d(?:[ -]?\d){12,18})"
    r"|(?P<world>\+[1-9](?:\d{7,14}|\d{0,2}[ .-]?(?:\(0\)[ ]?)?"
    r"(?:\d(?:[ .-]\d\d){4}|\d{2,3}(?:[ .-]\d\d){3}|\d{7,12}|\d{1,4}[ .-](?:\d{5,8}|\d{3,4}[ .-]\d{3,4})))(?!\d))"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ ]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4})"
    r")(?![\w/-]|\.\d)"
)
KINDS = ("iban", "ip", "iso", "dmy", "ssn", "pairs", "card", "world", "phone")
EMAIL = re.compile(r"(?<![\w.%+-])([A-Za-z0-9][\w.%+-]*)(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})", re.ASCII)


SHARED = {"iso": "date", "dmy": "date", "pairs": "phone", "world": "phone"}
"""Kinds that are formats of the same values."""


def permute(value: int, size: int, key: bytes, valid: Callable[[int], bool] = lambda _: True) -> int:
    """Where a permutation of the valid numbers below ``size`` takes ``value``."""
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)
    while True:
        left, right = value % left_size, value // left_size
        for i in range(ROUNDS):
            source = right if i % 2 == 0 else left
            mask = int.from_bytes(hashlib.blake2b(b"%d:%d:%d" % (i, size, source), key=key, digest_size=32).digest(), "big")
            if i % 2 == 0:
                left = (left + mask) % left_size
            else:
                right = (right + mask) % right_size
        value = right * left_size + left
        if value < size and valid(value):
            return value


def _luhn_digit(digits: str) -> int:
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _refill(form: str, digits: str) -> str:
    """``form`` with its digits replaced in order."""
    fresh = iter(digits)
    return re.sub(r"\d", lambda _: next(fresh), form)


def _digits(form: str, key: bytes, valid: Callable[[str], bool] = lambda _: True) -> str:
    digits = re.sub(r"\D", "", form)
    n = len(digits)
    return f"{permute(int(digits), 10**n, key, lambda v: valid(f'{v:0{n}}')):0{n}}"


def _day(year: str, month: str, day: str) -> int | None:
    try:
        n = date(int(year), int(month), int(day)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    return n if 0 <= n < DAYS else None


def _day_format(digits: str, kind: str) -> tuple[int, str] | None:
    """The day that digits stand for and their layout; month first only if day first isn't valid."""
    if kind == "iso":
        layouts = [("%Y%m%d", digits[:4], digits[4:6], digits[6:])]
    else:
        layouts = [("%d%m%Y", digits[4:], digits[2:4], digits[:2]), ("%m%d%Y", digits[4:], digits[:2], digits[2:4])]
    return next(((n, layout) for layout, *parts in layouts if (n := _day(*parts)) is not None), None)


def _after_12th(day: int) -> bool:
    return date.fromordinal(FIRST_DAY + day).day > 12


def _iban_check(country: str, account: str) -> str:
    """The two check digits of an account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def _valid_ssn(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def _number(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of a number, or none if it fails the checks of its kind."""
    digits = re.sub(r"\D", "", value)
    if kind == "ip":
        parts = [int(x) for x in value.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key).to_bytes(4, "big")))
    if kind in ("iso", "dmy"):
        found = _day_format(digits, kind)
        if found is None:
            return None
        day, layout = found
        late = _after_12th(day)
        new = date.fromordinal(FIRST_DAY + permute(day, DAYS, key, lambda d: _after_12th(d) == late))
        return _refill(value, new.strftime(layout))
    if kind == "iban":
        plain = value.replace(" ", "")
        country, account = plain[:2], plain[4:]
        if _iban_check(country, account) != plain[2:4]:
            return None
        account = _refill(account, _digits(account, key + re.sub(r"\d", "0", country + account).encode()))
        return _refill(value, _iban_check(country, account) + re.sub(r"\D", "", account))
    if kind == "ssn":
        return _refill(value, _digits(value, key, _valid_ssn)) if _valid_ssn(digits) else None
    if kind == "card":
        if _luhn_digit(digits[:-1]) != int(digits[-1]):
            return None
        body = _digits(digits[:-1], key)
        return _refill(value, f"{body}{_luhn_digit(body)}")
    if not 9 <= len(digits) <= 15:
        return None
    # The last nine digits are the same with and without a country's code, so both forms stay linked.
    return _refill(value, digits[:-7] + _digits(digits[-7:], key + digits[-9:-7].encode()))


def _name(value: str, key: bytes) -> str:
    """The part of an address before the ``@``: letters stay letters, digits digits, the rest stays."""
    alphabets = ["0123456789" if c.isdigit() else "abcdefghijklmnopqrstuvwxyz" if c.islower() else "ABCDEFGHIJKLMNOPQRSTUVWXYZ" if c.isupper() else c for c in value]
    number, size = 0, 1
    for c, alphabet in zip(value, alphabets, strict=True):
        number, size = number * len(alphabet) + alphabet.index(c), size * len(alphabet)
    number, out = permute(number, size, key), []
    for alphabet in reversed(alphabets):
        number, i = divmod(number, len(alphabet))
        out.append(alphabet[i])
    return "".join(reversed(out))


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """What takes the place of a value in every text; none if the value isn't valid."""
    own = hashlib.blake2b(SHARED.get(kind, kind).encode(), key=key, digest_size=32).digest()
    return _name(value, own) if kind == "name" else _number(kind, value, own)


def replace_personal(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with pseudonyms, and how many it has."""
    n = 0

    def swap(kind: str, value: str) -> str:
        nonlocal n
        new = pseudonym(kind, value, key)
        n += new is not None
        return value if new is None else new

    text = NUMBERS.sub(lambda m: swap(next(k for k in KINDS if m[k]), m[0]), text)
    if "@" in text:
        text = EMAIL.sub(lambda m: swap("name", m[0]), text)
    return text, n


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``(doc_id, text, n_pseudonyms)`` for every row of ``docs``.

    Replaced are IPv4 addresses, dates, social security numbers, card numbers,
    IBANs (all but country and letters), phone numbers (their last seven
    digits) and the names in e-mail addresses, each only if it is valid. Dates
    keep whether their day is after the 12th, so that one that only makes sense
    with the month first still does. A missing text stays missing, an empty one
    empty, both with no pseudonyms. Repeated rows stay alike. An empty table
    gives an empty result. Other columns are ignored. ``key`` has 1 to 64
    bytes; whoever has it can undo the pseudonyms.
    """

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            done = [(None, 0) if t is None else replace_personal(t, key) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
                ["doc_id", "text", "n_pseudonyms"],
            )

    return docs.select("doc_id", "text").mapInArrow(replace, "doc_id long, text string, n_pseudonyms long")
