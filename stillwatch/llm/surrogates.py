"""Personal data in texts replaced by surrogates of the same kind and form.

Found are e-mail addresses, phone numbers, card and other long numbers, IPv4 addresses, access
keys, passwords and tokens, and person names (a known given name or a title before a capitalised
word; the parts of a name found are then replaced throughout the text).

A surrogate is a keyed permutation of what it replaces, so the same entity has the same surrogate
in every text, different entities of a kind have different ones, and none keeps its own value:

* digits, vowels and consonants stay so, in the same case and script, and separators stay; letters of
  other scripts are exchanged for their neighbours in Unicode;
* valid card numbers stay valid and keep their first digit, private addresses stay private, mail
  addresses keep their top-level or example domain;
* phone numbers keep their country code and the first digit after it, and have the same other digits
  whether they are written with the country code or without;
* given names are exchanged within lists of one gender and script, and Russian surnames keep the
  ending that marks it.

Whoever knows the key can undo the surrogates, so it comes from the caller and is kept apart from the texts;
``run_key`` draws one at random where none is given.

Before texts are rewritten, the entities of all texts are checked for two that share a surrogate;
if there are any, the key is changed and the check repeated, up to ``TRIES`` times.
"""

from __future__ import annotations

import hashlib
import os
import re
import secrets
import warnings
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.llm.rows import with_columns
from stillwatch.llm.words import Cache, digest

#: Common given names by script and gender; a name is exchanged for another of its own list.
GIVEN_NAMES = {
    "latin female": "Alice Amelia Anna Camille Carmen Charlotte Claire Clara Elena Elizabeth Emily Emma Hannah Ines Isabel "
    "Jane Jennifer Julia Karen Laura Linda Lucia Maria Marie Mary Olivia Patricia Sarah Sophie Susan "
    "Amanda Amy Ana Anne Barbara Beatriz Birgit Brigitte Catherine Céline Christine Cristina Deborah Dolores Eva Françoise "
    "Gabriele Helen Helga Isabelle Jessica Josefa Juliette Karin Katharina Kimberly Lena Lisa Margaret Marta Martina Melissa "
    "Monika Monique Nancy Nathalie Nicole Petra Pilar Rachel Rebecca Rosa Sabine Sandra Sharon Sofia Stephanie Sylvie Teresa Ursula Valérie",
    "latin male": "Andreas Antonio Carlos Charles Daniel David Felix Hans Henry Jack James Jean John Jorge Jose Juan Klaus "
    "Louis Lukas Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas Walter William "
    "Alain Alejandro Alexander Andrew Anthony Antoine Benjamin Bernard Bernd Brian Christian Christopher Diego Donald Edward Eric "
    "Fernando Francisco François Frank George Georg Gérard Günter Heinz Helmut Jacques Javier Jeffrey Joseph José Joshua Jürgen "
    "Kenneth Kevin Luis Manuel Markus Martin Matthew Matthias Michel Nicolas Pablo Pedro Philippe Rafael Ronald Sebastian Sergio Steven Timothy Uwe Wolfgang",
    "cyrillic female": "Анна Валентина Вера Екатерина Елена Ирина Людмила Мария Наталья Ольга Светлана Татьяна",
    "cyrillic male": "Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Павел Сергей Юрий",
}
#: Words that stand before a surname.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Don Doña Господин Госпожа"
#: Endings of Russian surnames, the feminine ones first.
SURNAME_ENDINGS = ("ова", "ева", "ина", "ская", "ов", "ев", "ин", "ский")
#: Characters that are exchanged for each other.
CLASSES = (
    "0123456789", "aeiouy", "bcdfghjklmnpqrstvwxz", "áéíóúàèìòùâêîôûäëïöü", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
    "αειουηω", "βγδζθκλμνξπρστφχψ",
)
_CLASS = {c: letters for letters in CLASSES for c in letters}
#: Marks that may make up a password.
SYMBOLS = "!#$%&()*+-./:<=>?@[]^_{|}~"
#: Country codes of one and two digits; all others have three.
SHORT_COUNTRY_CODES = {
    *"1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58".split(),
    *"60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split(),
}
#: Keys that are tried before two entities with one surrogate are reported and left so.
TRIES = 8


@lru_cache(maxsize=10_000)
def exchangeable(c: str) -> str:
    """The characters that ``c``, in lower case, may be exchanged for, itself included; none for separators."""
    if c in _CLASS:
        return _CLASS[c]
    if c.isdecimal():
        return "".join(chr(ord(c) - int(c) + d) for d in range(10))
    if not c.isalpha():
        return ""
    first = ord(c) & ~63
    return "".join(o for o in map(chr, range(first, first + 64)) if o.isalpha() and o == o.lower())

_CAPITAL = r"[A-ZÀ-ÖØ-ÞА-ЯΑ-Ω][\w’'-]*\w"
EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
#: Forms of numbers from the most to the least special; separators hold a form together.
NUMBER = re.compile(
    r"(?<![\w.+-])(?:(?P<ip>(?:\d{1,3}\.){3}\d{1,3})"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]\d{2,8}){1,4}|\+\d{8,15}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d(?:[ .-]\d{2,4}){3,5}"  # +33 6 12 34 56 78
    r"|0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})"  # 06 12 34 56 78
    r"|(?=(?:[ ()/-]{0,2}\d){8})(?:\(0\d{2,5}\) ?|0\d{2,5}[ /-])\d{2,8}(?:[ -]\d{2,5}){0,3}"  # 020 7946 0958, 030/1234567
    r"|[6-9]\d\d(?:(?: \d{3}){2}|(?: \d\d){3})|9\d \d{3}(?: \d\d){2})"  # 612 345 678, 91 123 45 67
    r"|(?P<card>\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})"
    r"|(?P<number>\d{3}-\d{2}-\d{4}|\d{7,12}))(?![\w-]|\.\d)"
)
SECRET = re.compile(r"(?:[Pp]assword|PASSWORD|[Pp]asswd|[Tt]oken|TOKEN|[Ss]ecret|SECRET|[Aa]pi[_-]?[Kk]ey|API_KEY)\s*[=:]\s*[\"']?([^\s\"',;]{6,})")
ACCESS_KEY = re.compile(r"\bA(?:KIA|SIA)([0-9A-Z]{16})\b")
#: Looked for at every capitalised word, as any of them may stand before a name.
NAME = re.compile(rf"\b(?=[A-ZÀ-ÖØ-ÞА-ЯΑ-Ω])(?=(?:({'|'.join(TITLES.split())})\.? )?({_CAPITAL})(?: ({_CAPITAL}))?)")
_TITLES = set(TITLES.split())
_LISTED = {name: names.split() for names in GIVEN_NAMES.values() for name in names.split()}


class Permutation:
    """Keyed permutations of the numbers below any size, without fixed points."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _mix(self, tweak: bytes, turn: int, value: int, bits: int) -> int:
        data = b"%b/%d/%d" % (tweak, turn, value)
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=32).digest()) & ((1 << bits) - 1)

    def _network(self, value: int, size: int, tweak: bytes, turns: range) -> int:
        """A Feistel network on two halves, repeated until the number is below ``size`` again."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        last = (1 << half) - 1
        while True:
            left, right = value >> half, value & last
            for turn in turns:
                if turns.step > 0:
                    left, right = right, left ^ self._mix(tweak, turn, right, half)
                else:
                    left, right = right ^ self._mix(tweak, turn, left, half), left
            value = left << half | right
            if value < size:
                return value

    def __call__(self, value: int, size: int, tweak: bytes) -> int:
        """The number that follows ``value`` on a secret circle through all numbers below ``size``."""
        place = self._network(value, size, tweak, range(8))
        return self._network((place + 1) % size, size, tweak, range(7, -1, -1))


class Surrogates:
    """Replaces the personal data in a text."""

    def __init__(self, key: bytes):
        self.permutation = Permutation(key)
        self.made = Cache(lambda found: self._made(*found), 100_000)

    def form(self, text: str, tweak: str, symbols: str = "") -> str:
        """``text`` with its letters, digits and the given ``symbols`` permuted within their classes; case stays."""
        low = [c.lower() if len(c.lower()) == 1 else c for c in text]
        classes = [symbols if c in symbols else exchangeable(c) for c in low]
        spots = [(k, own) for k, own in enumerate(classes) if len(own) > 1 and low[k] in own]
        value, size = 0, 1
        for k, letters in spots:
            value, size = value * len(letters) + letters.index(low[k]), size * len(letters)
        if size == 1:  # nothing to exchange, as in a row of emoji
            return hashlib.blake2b(text.encode(), key=self.permutation.key, digest_size=8).hexdigest() if text else text
        shape = "".join(letters[0] for _, letters in spots)
        value = self.permutation(value, size, f"{tweak}/{shape}".encode())
        out = list(text)
        for k, letters in reversed(spots):
            value, at = divmod(value, len(letters))
            out[k] = letters[at] if text[k] == low[k] else letters[at].upper()
        return "".join(out)

    def _digits(self, text: str, tweak: str, first: int = 0, last: int | None = None) -> str:
        """``text`` with the digits from ``first`` to ``last`` permuted."""
        spots = [k for k, c in enumerate(text) if c.isdecimal() and c.isascii()][first:last]
        if not spots:
            return text
        own = self.form("".join(text[k] for k in spots), tweak)
        out = list(text)
        for k, c in zip(spots, own, strict=True):
            out[k] = c
        return "".join(out)

    def _made(self, kind: str, text: str) -> str:
        if kind == "email":
            local, _, domain = text.partition("@")
            labels = domain.split(".")
            kept = 2 if labels[-2].lower() == "example" else 1
            host = ".".join(labels[:-kept])
            # A host name is the same in every address, and an address is a person at a host.
            return ".".join([f"{self.form(local, 'email')}@{self.form(host, 'host')}", *labels[-kept:]]).replace("@.", "@")
        if kind == "phone":
            return self._digits(text, "phone", national_start(text) + 1)
        if kind == "card":
            out = self._digits(text, "card", 1, -1)
            last = max(k for k, c in enumerate(out) if c.isdecimal())
            return next(o for d in "0123456789" if luhn(o := out[:last] + d + out[last + 1 :]))
        if kind == "ip":
            return self._address(text)
        if kind == "given name":
            names = _LISTED[text.title()]
            new = names[self.permutation(names.index(text.title()), len(names), names[0].encode())]
            return new.upper() if text.isupper() else new
        if kind == "surname":
            ending = next((e for e in SURNAME_ENDINGS if text.lower().endswith(e) and len(text) > len(e) + 1), "")
            stem = text[: len(text) - len(ending)]
            return self.form(stem, "surname") + text[len(stem) :]
        return self.form(text, kind, SYMBOLS if kind == "secret" else "")

    def _address(self, text: str) -> str:
        parts = [int(p) for p in text.split(".")]
        kept = 1 if parts[0] in (10, 127) else 2 if parts[:2] == [192, 168] else 0
        value = int.from_bytes(bytes(parts[kept:]))
        while True:
            value = self.permutation(value, 256 ** (4 - kept), b"ip%d" % kept)
            out = parts[:kept] + list(value.to_bytes(4 - kept))
            if kept or (0 < out[0] < 224 and out[0] not in (10, 127) and out[:2] != [192, 168]) or not 0 < parts[0] < 224:
                return ".".join(map(str, out))

    def find(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and kind of the entities in a text, in order and without overlaps."""
        found = []
        if "@" in text:
            found += [(*m.span(), "email") for m in EMAIL.finditer(text)]
        for m in NUMBER.finditer(text):
            kind = m.lastgroup
            if kind == "ip" and max(map(int, m.group().split("."))) > 255 or kind == "card" and not luhn(m.group()):
                kind = "number"
            found.append((*m.span(), kind))
        if "=" in text or ":" in text:
            found += [(*m.span(1), "secret") for m in SECRET.finditer(text)]
        if "KIA" in text or "SIA" in text:
            found += [(*m.span(1), "access key") for m in ACCESS_KEY.finditer(text)]
        names: dict[str, str] = {}
        for m in NAME.finditer(text):
            title, first, second = m.groups()
            if first in _TITLES:
                continue
            if title:
                names |= {first: "given name" if first.title() in _LISTED else "surname"} | ({second: "surname"} if second else {})
            elif second and first.title() in _LISTED:
                names |= {first: "given name", second: "surname"}
        if names:
            either = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
            found += [(*m.span(), names[m.group()]) for m in re.finditer(rf"\b(?:{either})\b", text)]
        out, end = [], 0
        for start, stop, kind in sorted(found, key=lambda f: (f[0], -f[1])):
            if start >= end:
                out.append((start, stop, kind))
                end = stop
        return out

    def __call__(self, text: str) -> tuple[str, list[str], list[str]]:
        """The text with surrogates, their kinds and the surrogates themselves."""
        spots = self.find(text)
        new = [self.made[kind, text[start:end]] for start, end, kind in spots]
        out, at = [], 0
        for (start, end, _), surrogate in zip(spots, new, strict=True):
            out += [text[at:start], surrogate]
            at = end
        return "".join([*out, text[at:]]), [s[2] for s in spots], new


def luhn(text: str) -> bool:
    """Whether the digits of a number carry a valid check digit."""
    digits = [int(c) for c in text if c.isdecimal()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def national_start(phone: str) -> int:
    """How many digits stand before the national number: the country code and the 0 for calls within the country."""
    digits = "".join(c for c in phone if c.isdecimal())
    code = 0
    if phone.startswith("+"):
        code = next((n for n in (1, 2) if digits[:n] in SHORT_COUNTRY_CODES), 3)
    return code + (digits[code : code + 1] == "0")


def canonical(kind: str, text: str) -> str:
    """What makes two mentions the same entity: neither case nor separators."""
    if kind in ("phone", "card", "number"):
        digits = "".join(c for c in text if c.isdecimal())
        return digits[national_start(text) :] if kind == "phone" else digits
    return text.lower() if kind in ("email", "surname", "given name") else text


def _surrogates(df: DataFrame, key: bytes) -> Callable[[], Surrogates]:
    made: dict[int, Surrogates] = {}
    return lambda: made.get(0) or made.setdefault(0, Surrogates(key))


def colliding(docs: DataFrame, key: bytes) -> DataFrame:
    """Surrogates that more than one entity of a kind would get, over all texts of ``docs``."""
    surrogates = _surrogates(docs, key)

    def entities(batches):
        for batch in batches:
            run, found = surrogates(), set()
            for text in batch.column("text").to_pylist():
                for start, end, kind in run.find(text or ""):
                    own = text[start:end]
                    found.add((kind, digest(canonical(kind, run.made[kind, own]).encode()), digest(canonical(kind, own).encode())))
            columns = list(zip(*found, strict=True)) or [[]] * 3
            types = (pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["kind", "surrogate", "entity"]
            )

    found = docs.select("text").mapInArrow(entities, "kind string, surrogate long, entity long").distinct()
    return found.groupBy("kind", "surrogate").agg(F.count("*").alias("entities")).where("entities > 1")


def run_key() -> bytes:
    """The secret in the environment variable ``SURROGATE_KEY``, or a random key for this run alone."""
    return os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(32)


def distinct_key(docs: DataFrame, key: bytes) -> bytes:
    """``key``, or the first key derived from it, that gives all entities surrogates of their own."""
    for _ in range(TRIES):
        shared = colliding(docs, key).first()
        if shared is None:
            return key
        key = hashlib.blake2b(key).digest()
    warnings.warn(f"{shared['entities']} entities of the kind '{shared['kind']}' share a surrogate under every key tried", stacklevel=2)
    return key


def pseudonymised(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their kinds and values in ``pii``.

    Null and empty texts stay as they are.
    """
    surrogates = _surrogates(docs, key)
    entity = pa.struct([("kind", pa.string()), ("surrogate", pa.string())])

    def made(batch: pa.RecordBatch) -> list[pa.Array]:
        run = surrogates()
        found = [run(t) if t else (t, [], []) for t in batch.column("text").to_pylist()]
        pii = [[{"kind": k, "surrogate": s} for k, s in zip(f[1], f[2], strict=True)] for f in found]
        return [pa.array([f[0] for f in found], pa.string()), pa.array(pii, pa.list_(entity))]

    return with_columns(docs, made, "text string, pii array<struct<kind: string, surrogate: string>>")


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates for the personal data in ``text``, and no other change."""
    surrogates = _surrogates(docs, distinct_key(docs, key))

    def made(batch: pa.RecordBatch) -> list[pa.Array]:
        run = surrogates()
        return [pa.array([run(t)[0] if t else t for t in batch.column("text").to_pylist()], pa.string())]

    return with_columns(docs, made, "text string").select(*[F.col(f"`{c}`") for c in docs.columns])
