"""Pseudonyms that keep the format of personal data.

Card numbers, account numbers, social security numbers, phone numbers, network
addresses, dates and e-mail names are recognised by form and then validated
(check digits, calendar, ranges). Each value is permuted within its own format by
a keyed Feistel network. The permutation is one to one, so with one key equal
values get equal pseudonyms in every document, however they are punctuated, and
different values stay different. Without the key they can't be turned back.

Text around the values isn't touched, and neither are numbers that fail
validation.
"""

from __future__ import annotations

import logging
import re
import secrets
from collections.abc import Callable
from datetime import date
from functools import cache, lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "spark.docfold.pseudonymKey"
ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()

EMAIL = re.compile(r"(?<![\w.+-])([\w.+-]{1,64})(@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24})(?![\w-])")
# Area code, exchange and line of the North American numbering plan.
LOCAL_PHONE = r"(?:1[ .-])?[2-9]\d{2}[ .-][2-9]\d{2}[ .-]\d{4}"
# The world's calling codes: one or two digits as listed, three otherwise.
CALLING_CODE = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
NUMBERS = {
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    "date": r"\d{4}-\d{2}-\d{2}|\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "card": r"\d(?:[ -]?\d){12,18}",
    "phone": LOCAL_PHONE + r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]\d{2,4}){2,4}"
    r"|\+\d{1,3}[ .-]?\(?\d{1,5}\)?(?:[ .-]?\d{2,8}){1,5}|\+\d{8,15}",
}


def _any_of(kinds: dict[str, str]) -> re.Pattern:
    return re.compile(
        r"(?<![\w.+-])(?:" + "|".join(f"(?P<{k}>{form})" for k, form in kinds.items()) + r")(?!(?!T\d\d:)[\w-]|\.\d)"
    )


NUMBER = _any_of(NUMBERS)
# For a run of digits that holds no card number.
OTHER = _any_of({k: form for k, form in NUMBERS.items() if k != "card"})
# A run of digit groups may hold a card number beside others; these are the networks' first digits and lengths.
RUN = re.compile(r"\d(?:[ -]?\d)*")
CARD = re.compile(r"4\d{12}(?:\d{3}){0,2}|3\d{13,15}|[25]\d{15}|(?:5[06-8]|6\d)\d{11,17}")
AREA_AND_EXCHANGE = re.compile(r"[2-9]\d{2}[2-9]")
GROUP = re.compile(r"[+(]*\w+")


class Permutation:
    """A keyed permutation of 0..size-1: a Feistel network, walked until it lands below ``size``."""

    def __init__(self, key: bytes):
        self.key = key

    def _half(self, kind: str, step: int, value: int, bits: int) -> int:
        width = (value.bit_length() + 7) // 8 or 1
        seed = b"%b:%d:%d:" % (kind.encode(), step, bits) + value.to_bytes(width, "big")
        out = b"".join(blake2b(seed + b"%d" % i, key=self.key, digest_size=64).digest() for i in range(bits // 512 + 1))
        return int.from_bytes(out, "big") & ((1 << bits) - 1)

    def __call__(self, kind: str, value: int, size: int) -> int:
        bits = max(1, ((size - 1).bit_length() + 1) // 2)
        low = (1 << bits) - 1
        while True:
            left, right = value >> bits, value & low
            for step in range(ROUNDS):
                left, right = right, left ^ self._half(kind, step, right, bits)
            value = left << bits | right
            if value < size:
                return value


def luhn_digit(digits: str) -> int:
    """The check digit that completes ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _fill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced, in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in pattern)


def _is_card(digits: str) -> bool:
    return luhn_digit(digits[:-1]) == int(digits[-1]) and len(set(digits)) > 1


def _card_inside(run: str) -> tuple[int, int] | None:
    """Where a card number lies among the digit groups of ``run``: the first one, and the longest from there."""
    groups = [m.span() for m in re.finditer(r"\d+", run)]
    for i, (start, _) in enumerate(groups):
        digits, best = "", None
        for low, high in groups[i:]:
            digits += run[low:high]
            # Columns of short numbers would pass by chance.
            if high - low < 3 or len(digits) > 19:
                break
            if CARD.fullmatch(digits) and _is_card(digits):
                best = start, high
        if best:
            return best
    return None


def _iban_check(country: str, rest: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in rest + country + "00")) % 97


class Pseudonyms:
    """Replaces personal data in a text; one instance for one key."""

    def __init__(self, key: str):
        self.permute = lru_cache(100_000)(Permutation(blake2b(key.encode(), digest_size=32).digest()))

    def email(self, m: re.Match) -> str:
        """Letters stay letters, digits stay digits, and the domain stays."""
        name, value, size = m[1].lower(), 0, 1
        kinds = [10 if "0" <= c <= "9" else 26 if "a" <= c <= "z" else 1 for c in name]
        for c, n in zip(name, kinds, strict=True):
            if n > 1:
                value, size = value * n + int(c, 36) % (10 if n == 10 else 36) - (10 if n == 26 else 0), size * n
        if size == 1:
            return m[0]
        value, out = self.permute("email", value, size), []
        for c, n in zip(reversed(name), reversed(kinds), strict=True):
            if n > 1:
                value, digit = divmod(value, n)
                c = chr(digit + (48 if n == 10 else 97))
            out.append(c)
        return "".join(reversed(out)) + m[2]

    def iban(self, text: str) -> str:
        plain = text.replace(" ", "")
        country, rest = plain[:2], plain[4:]
        if not 15 <= len(plain) <= 34 or int("".join(str(int(c, 36)) for c in rest + plain[:4])) % 97 != 1:
            return text
        digits = "".join(filter(str.isdigit, rest))
        if not digits:
            return text
        rest = _fill(rest, f"{self.permute('iban', int(digits), 10 ** len(digits)):0{len(digits)}d}")
        new = iter(f"{country}{_iban_check(country, rest):02d}{rest}")
        return "".join(c if c == " " else next(new) for c in text)

    def ip(self, text: str) -> str:
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return text
        return ".".join(map(str, self.permute("ip", int.from_bytes(bytes(parts), "big"), 2**32).to_bytes(4, "big")))

    def date(self, text: str) -> str:
        """Any day from 1900 to 2099. With slashes the month comes first, unless only the other order is a date."""
        parts = [int(p) for p in re.split(r"\D", text)]
        orders = {"-": ("ymd",), ".": ("dmy",), "/": ("mdy", "dmy")}[re.search(r"\D", text)[0]]
        for order in orders:
            try:
                day = date(*(parts[order.index(k)] for k in "ymd")).toordinal() - FIRST_DAY
            except ValueError:
                continue
            if not 0 <= day < DAYS:
                return text
            new = date.fromordinal(FIRST_DAY + self.permute("date", day, DAYS))
            fields = {"y": f"{new.year:04d}", "m": f"{new.month:02d}", "d": f"{new.day:02d}"}
            return re.search(r"\D", text)[0].join(fields[k] for k in order)
        return text

    def ssn(self, text: str) -> str:
        # As numbers, since digits of other scripts match as well.
        area, group, serial = (int(part) for part in text.split("-"))
        if area in (0, 666) or area >= 900 or group == 0 or serial == 0:
            return text
        # Areas 001 to 899 without 666, groups from 01, serials from 0001.
        at = (area - 1 - (area > 666)) * 99 * 9999 + (group - 1) * 9999 + serial - 1
        rest, serial_no = divmod(self.permute("ssn", at, 898 * 99 * 9999), 9999)
        area_no, group_no = divmod(rest, 99)
        return f"{area_no + 1 + (area_no >= 665):03d}-{group_no + 1:02d}-{serial_no + 1:04d}"

    def card(self, text: str) -> str:
        """The first digit names the network and stays; the check digit is made anew."""
        digits = "".join(filter(str.isdigit, text))
        if not _is_card(digits):
            return text
        n = len(digits) - 2
        body = digits[0] + f"{self.permute('card', int(digits[1:-1]), 10**n):0{n}d}"
        return _fill(text, body + str(luhn_digit(body)))

    def phone(self, text: str) -> str:
        """The country code stays, and equal numbers stay equal however they are written.

        Numbers need 9 to 15 digits, and a plus, an area code in brackets or the form 212-555-0143.
        """
        digits = "".join(filter(str.isdigit, text))
        if not 9 <= len(digits) <= 15 or text[0] not in "+(" and not re.fullmatch(LOCAL_PHONE, text):
            return text
        code = CALLING_CODE.match(digits)[0] if text[0] == "+" else "1" if len(digits) == 11 and digits[0] == "1" else ""
        rest = digits[len(code) :]
        if len(rest) == 10 and code in ("", "1"):
            return _fill(text, code + self._ten_digits(rest))
        return _fill(text, code + f"{self.permute('phone', int(rest), 10 ** len(rest)):0{len(rest)}d}")

    def _ten_digits(self, number: str) -> str:
        """Numbers that fit the North American plan become such numbers, and the others become others."""
        if AREA_AND_EXCHANGE.match(number):
            area, line = divmod(int(number), 10**7)
            at = (area - 200) * 800 * 10**4 + line - 200 * 10**4
            area, line = divmod(self.permute("phone", at, 800 * 800 * 10**4), 800 * 10**4)
            return f"{area + 200}{line + 200 * 10**4:07d}"
        while True:
            number = f"{self.permute('phone', int(number), 10**10):010d}"
            if not AREA_AND_EXCHANGE.match(number):
                return number

    def replace(self, text: str | None) -> tuple[str | None, list[str]]:
        """The text with pseudonyms, and the kind of each value replaced."""
        found: list[str] = []

        def counted(kind: str, make: Callable, value) -> str:
            new = make(value)
            if new != (value if isinstance(value, str) else value[0]):
                found.append(kind)
            return new

        if text and "@" in text:
            text = EMAIL.sub(lambda m: counted("email", self.email, m), text)
        if text and DIGIT.search(text):
            text = self._numbers(text, counted)
        return text, found

    def _numbers(self, text: str, counted: Callable) -> str:
        """Where a match fails validation, the search goes on inside it."""
        out, done, at = [], 0, 0
        # Up to here the text is known to hold no card number.
        run = 0
        while at < run or (m := NUMBER.search(text, at)):
            if at < run and ((m := OTHER.search(text, at)) is None or m.start() >= run):
                at = run
                continue
            start, end = m.span()
            # Long decimals with a comma aren't card numbers, but the fields of a table may be.
            decimal = m.lastgroup == "card" and DECIMAL.search(text, max(0, start - 2), start)
            if decimal and not CARD.fullmatch(re.sub("[ -]", "", m[0])):
                new = m[0]
            else:
                new = counted(m.lastgroup, getattr(self, m.lastgroup), m[0])
            if new == m[0] and m.lastgroup == "card":
                digits = RUN.match(text, start)
                if (inside := _card_inside(digits[0])) is None:
                    at, run = start, digits.end()
                    continue
                low, end = start + inside[0], start + inside[1]
                new = self._numbers(text[start:low], counted) + counted("card", self.card, text[low:end])
            elif new == m[0]:
                at = GROUP.match(text, start).end()
                continue
            out += [text[done:start], new]
            done = at = end
        return "".join([*out, text[done:]])


DECIMAL = re.compile(r"\d,$")
DIGIT = re.compile(r"\d[\d .()/-]*\d[\d .()/-]*\d")


def pseudonymised(text: str | Column, key: str) -> Column:
    """A struct column: ``text`` with pseudonyms, and ``kinds`` with the kind of each value replaced, sorted.

    A null text stays null and an empty one empty, without kinds.
    """

    @F.pandas_udf("text string, kinds array<string>")
    def run(texts: pd.Series) -> pd.DataFrame:
        make = Pseudonyms(key)
        rows = [make.replace(t) for t in texts]
        return pd.DataFrame({"text": pd.Series([r[0] for r in rows], dtype=object), "kinds": [sorted(r[1]) for r in rows]})

    return run(text)


@cache
def _drawn_key() -> str:
    """A random secret, the same for all jobs of this process and kept nowhere else."""
    logging.getLogger(__name__).warning("%s isn't set: pseudonyms of this run won't match those of others", KEY_SETTING)
    return secrets.token_hex(32)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret in the session's ``spark.docfold.pseudonymKey``.

    Without one, a local session uses a public key for trials, and a cluster a random
    secret: its pseudonyms can't be turned back, but only match within one application.
    """
    if key := spark.conf.get(KEY_SETTING, None):
        return key
    return "trial" if spark.sparkContext.master.startswith("local") else _drawn_key()


def with_pseudonyms(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; rows and other columns stay."""
    return docs.withColumn(text, pseudonymised(text, pseudonym_key(spark))["text"])


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data, and what kinds of data it held."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    docs = docs.select("doc_id", pseudonymised("text", pseudonym_key(spark)).alias("new"))
    return docs.select("doc_id", "new.text", "new.kinds", F.size("new.kinds").alias("n_replaced"))
