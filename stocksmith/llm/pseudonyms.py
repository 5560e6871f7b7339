"""Pseudonyms for personal data that keep its format.

Numbers, dates, addresses and keys are found by pattern and validated (check digits, calendar, number
ranges); what fails stays as it is. A value is numbered within its format, the number is permuted by a
keyed Feistel network, and the result is written back in the same places. So a card number turns into
another valid card number, and equal values get equal pseudonyms in all documents.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

#: Country codes have one, two or three digits, which their beginning tells.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"

#: Phone numbers: North American ones with and without country code, others with one, and those that begin
#: with 0. The first and the third may have a few other signs between their groups of digits.
PHONES = (
    r"(?<!\w)\+1\W{0,4}\d{3}\W{0,4}\d{3}\W{0,4}\d{4}(?!\w)",
    r"(?<!\w)(?:\+|00(?=[1-9]))\d(?:[ \xa0()./-]{0,3}\d){7,14}(?<=\d\d)(?!\w)",
    r"(?<!\w)\+\d{1,3}\W{0,4}\d{2,4}\W{0,4}\d{3}\W{0,4}\d{3,4}(?!\w)",
    r"(?<![\w.,+-])(?:1[ \xa0.-])?(?:\([2-9]\d\d\)[ \xa0.-]?|[2-9]\d\d[ \xa0./-])[2-9]\d\d[ \xa0.-]\d{4}(?!\w|[.-]\d)",
    r"(?<![\w.,+-])\(?0[1-9](?:[ \xa0()./-]{0,2}\d){7,10}(?<=\d\d)(?!\w|[.-]\d)",
)

#: Formats by name; where several begin at one place, the first counts.
FORMATS = {
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])",
    "email": r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "date": r"(?<![\w./-])(?:\d{4}[./-]\d{1,2}[./-]\d{1,2}|\d{1,2}[./-]\d{1,2}[./-]\d{4})(?=T\d\d|(?![\w/-]))",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "card": r"(?<![\w-])(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))(?!\w)",
    "phone": "|".join(PHONES),
}


class Pseudonymiser:
    """Replaces validated personal data in texts under one secret key."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()
        pattern = "|".join(f"(?P<{name}>{format})" for name, format in FORMATS.items())
        self.find = re.compile(pattern.replace(r"\1", "(?P=gap)").replace("([ -])", "(?P<gap>[ -])"))
        self.replacers = {name: getattr(self, f"_{name}") for name in FORMATS}

    def permute(self, number: int, size: int, kind: str) -> int:
        """Another number below `size`, one to one for each key, size and kind."""
        half = math.isqrt(size - 1) + 1
        while True:
            left, right = divmod(number, half)
            for turn in range(ROUNDS):
                seed = f"{kind}:{size}:{turn}:{right}".encode()
                mixed = int.from_bytes(hashlib.blake2b(seed, key=self.key).digest())
                left, right = right, (left + mixed) % half
            number = left * half + right
            if number < size:  # else go round again: the walk ends within the format
                return number

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values it replaced."""
        if "@" not in text and not re.search(r"\d", text):
            return text, 0
        replaced = 0

        def other(match: re.Match) -> str:
            nonlocal replaced
            name = next(name for name in FORMATS if match[name] is not None)
            new = self.replacers[name](match[0])
            replaced += new is not None
            return match[0] if new is None else new

        return self.find.sub(other, text), replaced

    def _characters(self, value: str, kind: str, alphabets: tuple[str, ...] = (string.digits,)) -> str:
        """Permutes the characters of the given alphabets together and leaves the others in place."""
        places = [(i, letters) for i, c in enumerate(value) for letters in alphabets if c in letters]
        number, size = 0, 1
        for i, letters in places:
            number, size = number * len(letters) + letters.index(value[i]), size * len(letters)
        number, new = self.permute(number, size, kind), list(value)
        for i, letters in reversed(places):
            number, rest = divmod(number, len(letters))
            new[i] = letters[rest]
        return "".join(new)

    def _secret(self, value: str) -> str:
        return self._characters(value, "secret", ("0123456789abcdef" if value.lower() == value else "0123456789ABCDEF",))

    def _email(self, value: str) -> str:
        name, _, domain = value.partition("@")
        alphabets = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
        return f"{self._characters(name, f'email {domain.lower()}', alphabets)}@{domain}"

    def _iban(self, value: str) -> str | None:
        def remainder(text: str) -> int:
            return int("".join(str(int(c, 36)) for c in text[4:] + text[:4] if c != " ")) % 97

        if remainder(value.replace(" ", "")) != 1:
            return None
        body = self._characters(value[4:], f"iban {value[:2]}")
        return f"{value[:2]}{98 - remainder(f'{value[:2]}00{body}'.replace(' ', '')):02d}{body}"

    def _date(self, value: str) -> str | None:
        parts = re.split(r"(\D)", value)
        numbers = [int(part) for part in parts[::2]]
        for order in ((0, 1, 2),) if len(parts[0]) == 4 else ((2, 1, 0), (2, 0, 1)):  # day first if both are possible
            try:
                day = datetime.date(*(numbers[i] for i in order)).toordinal()
                break
            except ValueError:
                pass
        else:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        day = FIRST_DAY + self.permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date")
        new = datetime.date.fromordinal(day)
        width = min(map(len, parts[::2]))  # 1 if a day or month lacks its leading zero
        for i, number in zip(order, (new.year, new.month, new.day)):
            parts[2 * i] = f"{number:0{width}d}"
        return "".join(parts)

    def _ssn(self, value: str) -> str | None:
        def valid(number: str) -> bool:
            return number[:3] not in ("000", "666") and number[0] != "9" and number[4:6] != "00" and number[7:] != "0000"

        if not valid(value):
            return None
        while not valid(value := self._characters(value, "ssn")):
            pass
        return value

    def _ip(self, value: str) -> str | None:
        parts = [int(part) for part in value.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, self.permute(int.from_bytes(bytes(parts)), 1 << 32, "ip").to_bytes(4)))

    def _phone(self, value: str) -> str:
        """Keeps the country code or leading 0; a number that could be dialled turns into another such one."""
        american = re.match(r"\+?1?(?=\D*[2-9]\d\d\D*[2-9]\d\d\D*\d{4}$)", value)
        if american or value.startswith("+1"):
            country, rule = "+1", r"[2-9]\d\d[2-9]"
            begin = american.end() if american else 2
        elif value.startswith(("+", "00")):
            begin = re.match(COUNTRY, value.replace("00", "+", 1) if value[0] == "0" else value).end() + (value[0] == "0")
            country, rule = "+" + value[:begin].lstrip("+0"), ""
        else:
            country, rule, begin = "0", "[1-9]", value.index("0") + 1
        number = value[begin:]

        def fits(number: str) -> bool:
            return re.match(rule, re.sub(r"\D", "", number)) is not None

        new = self._characters(number, f"phone {country}")
        while fits(new) != fits(number):
            new = self._characters(new, f"phone {country}")
        return value[:begin] + new

    def _card(self, value: str) -> str | None:
        digits = re.sub(r"\D", "", value)
        if luhn_digit(digits[:-1]) != digits[-1]:
            return None
        body = self._characters(digits[:-1], "card")
        new = iter(body + luhn_digit(body))
        return "".join(next(new) if c.isdigit() else c for c in value)


def luhn_digit(digits: str) -> str:
    """The check digit that goes after `digits`."""
    doubled = "".join(str(int(c) * (2 if i % 2 == 0 else 1)) for i, c in enumerate(reversed(digits)))
    return str(-sum(map(int, doubled)) % 10)


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Replaces personal data in `text` and adds `n_replaced` (long). Null texts stay null, with 0.

    A column that already has the name n_replaced is replaced.
    """

    @F.pandas_udf("text string, n_replaced long")
    def replaced(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pseudonymiser = Pseudonymiser(key)
        for batch in texts:
            rows = [(None, 0) if x is None else pseudonymiser.replace(x) for x in batch]
            yield pd.DataFrame(rows, columns=["text", "n_replaced"])

    both = docs.withColumn("n_replaced", replaced(text))
    return both.withColumn(text, F.col("n_replaced.text")).withColumn("n_replaced", F.col("n_replaced.n_replaced"))
