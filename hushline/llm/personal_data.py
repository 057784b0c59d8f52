"""Replace personal data and secrets by keyed surrogates of the same type and format.

A surrogate is a keyed permutation of all values of one format, so different values never get the
same one and a value gets the same one everywhere, without a shared table. People are found by common
given names, titles and phrases that introduce them; their new names keep script and gender. Within a document every surrogate is also checked against the values found there.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hushline.llm.given_names import GIVEN
from hushline.llm.text import slices

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
ENTITIES = re.compile(
    r"""(?i:token|secret|password|passwd|api[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?(?P<secret>[\w+/~-][\w+/.=~@-]{6,}[\w+/=~@-])"""
    r"|(?<![A-Za-z0-9])(?P<access_key>AKIA[0-9A-Z]{16})(?![A-Za-z0-9])"
    r"|(?<![\w.+%-])(?P<email>[A-Za-z0-9][\w.+%-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24})"
    rf"|(?<![\d.])(?P<ip>(?:{_OCTET}\.){{3}}{_OCTET})(?!\.?\d)"
    r"|(?<![\w+])(?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}-\d{3}-\d{4})(?!\d)"
    r"|(?<![\d-])(?P<national_id>\d{3}-\d{2}-\d{4})(?![\d-])"
    r"|(?<![A-Za-z0-9])(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])"
    r"|(?<!\d)(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)", re.ASCII)

#: Titles before a surname, by gender.
TITLES = {"Mr": "m", "Mister": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Sir": "m", "Dr": "m", "Doctor": "m", "Prof": "m", "Professor": "m", "Herr": "m", "Herrn": "m", "Frau": "f",
          "Monsieur": "m", "Mme": "f", "Madame": "f", "Mlle": "f", "Sr": "m", "Señor": "m", "Sra": "f", "Señora": "f", "Srta": "f", "Господин": "m", "Госпожа": "f"}
#: Words that begin a sentence or stand in a heading rather than being a surname.
NO_SURNAME = set("""The And But For In On At To Of By He She It Is Was Has We You They This That With Und Der Die Das Ist Hat Er Sie Mit Et Les Il Elle Est Dans
                    El Los Las Un Una En Es Con И В На Он Она Они Это""".split())
SURNAMES = {
    "latin": ["Walker", "Keller", "Moreau", "Navarro", "Fischer", "Bennett", "Girard", "Ortega", "Lindner", "Carter", "Dupont", "Serrano", "Vogel", "Hughes", "Lambert", "Campos"],
    "cyrillic": ["Орлов", "Волков", "Зайцев", "Соколов", "Морозов", "Лебедев", "Козлов", "Новиков"],
}
_NAMED = {name: kind for kind, names in GIVEN.items() for name in names}
_CAPITAL = "[A-ZÀ-ÖØ-ÞĆČŁŚŞŠŻŽА-ЯЁ]"
_SURNAME = rf"(?:[DO]['’])?{_CAPITAL}[^\W\d_]+(?:-[^\W\d_]+)?"
#: A capitalised word before another one; initials and words like "von" can stand between them.
PEOPLE = re.compile(rf"({_CAPITAL}(?<!\w.)[^\W\d_]+(?:-{_CAPITAL}[^\W\d_]+)?)(\.?)"
                    rf"(?= (?:{_CAPITAL}\. ?)*(?:(?:van|von|der|den|de|del|della|di|da|dos|la|le|ten|zu|bin|al|el) )*({_SURNAME})(?: ({_SURNAME}))?)")
INTRODUCED = re.compile(r"(?:[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут) "
                        rf"({_CAPITAL}[^\W\d_]+(?:-{_CAPITAL}[^\W\d_]+)?)(?: ({_SURNAME}))?")


#: A capitalised word with all that hyphens and apostrophes join to it.
CAPITALISED = re.compile(rf"(?<!\w){_CAPITAL}[^\W\d_]*(?:[-'’][^\W\d_]+)*(?!\w)")

#: Surrogates tried in one format, or with one number of names, before a longer one.
ATTEMPTS = 16
#: Characters permuted at once, few enough for the keyed numbers to reach all of them.
PART = 128


class Surrogates:
    """Keyed replacements for one value at a time."""

    def __init__(self, key: bytes) -> None:
        self.key = blake2b(key, digest_size=32).digest()
        self.others: list[Surrogates] = []

    def attempt(self, number: int) -> Surrogates:
        """Independent replacements for each attempt; those of attempt 0 are its own."""
        while len(self.others) < number:
            self.others.append(Surrogates(self.key + b"%d" % len(self.others)))
        return self.others[number - 1] if number else self

    def number(self, label: str, *values: int) -> int:
        text = f"{label}:{':'.join(map(str, values))}".encode()
        return int.from_bytes(blake2b(text, key=self.key, digest_size=48).digest(), "little")

    def permuted(self, label: str, value: int, size: int) -> int:
        """The image of ``value`` under a keyed permutation of range(size)."""
        low = math.isqrt(max(size - 1, 0)) + 1
        while True:
            right, left = divmod(value, low)
            for turn in range(3):
                left = (left + self.number(label, size, 2 * turn, right)) % low
                right = (right + self.number(label, size, 2 * turn + 1, left)) % low
            value = right * low + left
            if value < size:
                return value

    def value(self, kind: str, text: str) -> str:
        """Another value of the same kind and format; the case of a letter has no influence."""
        if kind == "ip":
            own = int.from_bytes(bytes(map(int, text.split("."))), "big")
            return ".".join(map(str, self.permuted(kind, own, 1 << 32).to_bytes(4, "big")))
        begin, end = 0, len(text)
        if kind == "email":
            end = text.rindex(".")
        elif kind in ("access_key", "iban"):
            begin = 4
        elif kind == "phone" and text[0] == "+":
            begin = re.match(r"\+\d{1,3}?(?=\D|\d{7})", text).end() if re.match(r"\+\d{1,3}?(?=\D|\d{7})", text) else 2
        if kind == "card":
            digits = re.sub(r"\D", "", text)
            valid = _luhn(digits) == 0
            while True:
                text = self._letters(kind, text, 0, len(text))
                if (_luhn(re.sub(r"\D", "", text)) == 0) == valid:
                    return text
        return self._letters(kind, text, begin, end)

    def _letters(self, kind: str, text: str, begin: int, end: int) -> str:
        inner = text[begin:end]
        symbols = "0123456789abcdef" if kind == "secret" and re.fullmatch(r"(?=.*\d)[0-9a-f]+", inner) else ""
        symbols = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ" if kind in ("access_key", "iban") else symbols
        # Each part depends on all before it, so long values that differ anywhere stay different.
        out, before = [], text[:begin]
        for i in range(0, len(inner), PART):
            part = inner[i : i + PART]
            out.append(self._part(f"{kind}:{before}", part, symbols, text[end:].lower()))
            before = blake2b((before + part.lower()).encode(), digest_size=16).hexdigest()
        return text[:begin] + "".join(out) + text[end:]

    def _part(self, label: str, part: str, symbols: str, after: str) -> str:
        value, size, radices = 0, 1, []
        for c in part:
            known = symbols or ("0123456789" if c.isdigit() else "abcdefghijklmnopqrstuvwxyz")
            at = known.find(c if symbols else c.lower())
            radices.append((known if at >= 0 else "", c))
            if at >= 0:
                value, size = value + at * size, size * len(known)
        shape = "".join(str(len(known)) if known else c for known, c in radices)
        value = self.permuted(f"{label}:{shape}:{after}", value, size)
        out = []
        for known, c in radices:
            if known:
                value, at = divmod(value, len(known))
                c = known[at].upper() if c.isupper() else known[at]
            out.append(c)
        return "".join(out)


def _luhn(digits: str) -> int:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def _different(kind: str, value: str, surrogates: Surrogates, known: set[str], used: set[str]) -> str:
    """The first surrogate that is neither a value of the document nor taken in it.

    Each attempt has its own permutation. A short address, whose format a document can use up, grows.
    """
    for attempt in count():
        longer = "a" * (attempt // ATTEMPTS if kind == "email" else 0)
        found = surrogates.attempt(attempt).value(kind, longer + value)
        if found.lower() not in known and found not in used:
            used.add(found)
            return found


def _combined(names: list[str], surrogates: Surrogates, label: str, name: str, ending: str = "") -> Iterator[str]:
    """Names to replace one by, without end: single ones first, then ever more of them joined by hyphens."""
    for size in count(1):
        total = len(names) ** size
        at = surrogates.number(f"{label}{size}", *name.encode()) % total
        for i in range(min(total, ATTEMPTS)):
            number, parts = (at + i) % total, []
            for _ in range(size):
                number, own = divmod(number, len(names))
                parts.append(names[own] + ending)
            yield "-".join(parts)


def _given(name: str, kind: tuple[str, str], surrogates: Surrogates) -> Iterator[str]:
    """Given names to replace one by, best first."""
    names = GIVEN[kind]
    if name in names:
        yield names[surrogates.permuted("/".join(kind), names.index(name), len(names))]
    yield from _combined(names, surrogates, "given", name)


def _free(names: Iterator[str], name: str, known: set[str], used: set[str]) -> str:
    """The first of the names that is free; one that contains the old name only if others are hard to find."""
    for i, found in enumerate(names):
        if found.lower() not in known and found not in used and (i > 4 * ATTEMPTS or name.lower() not in found.lower()):
            used.add(found)
            return found
    raise ValueError("no name is left")


def _mentions(text: str, names: set[str]) -> Iterator[tuple[int, int]]:
    """Where names stand as whole words, the longest one that begins at a place."""
    for m in CAPITALISED.finditer(text):
        parts = [p.span() for p in re.finditer(r"[^\W\d_]+", m[0])]
        at = 0
        while at < len(parts):
            end = next((j for j in range(min(at + 3, len(parts)), at, -1) if m[0][parts[at][0] : parts[j - 1][1]] in names), 0)
            if end:
                yield m.start() + parts[at][0], m.start() + parts[end - 1][1]
            at = max(end, at + 1)


def _people(text: str, surrogates: Surrogates) -> list[tuple[int, int, str, str]]:
    """(begin, end, kind, surrogate) of given names and surnames, also where they stand on their own."""
    found, given, surnames, second = [], {}, {}, {}
    matches = []
    for m in PEOPLE.finditer(text):
        kind = None if m[2] else _NAMED.get(m[1]) or _NAMED.get(m[1].partition("-")[0])
        title = TITLES.get(m[1])
        if (kind or title) and m[3] not in NO_SURNAME:
            matches.append((m, kind, title))
    names = {m.start() for m, kind, _ in matches if kind}
    for m, kind, title in matches:
        if kind:
            given.setdefault(m[1], kind)
        if m.start(3) in names:  # a further given name
            continue
        kind = kind or ("cyrillic" if m[3][0] >= "Ѐ" else "latin", title)
        surnames.setdefault(m[3], kind)
        if m[4] and m[4] not in NO_SURNAME:  # often a second surname, but not surely one elsewhere
            second.setdefault(m[4], kind)
            found.append((*m.span(4), "surname", m[4]))
    for m in INTRODUCED.finditer(text):
        kind = _NAMED.get(m[1]) or ("cyrillic" if m[1][0] >= "Ѐ" else "latin", "f" if m[1][-1] in "aая" else "m")
        given.setdefault(m[1], kind)
        if m[2] and m[2] not in NO_SURNAME:
            surnames.setdefault(m[2], kind)
    if not given and not surnames:
        return []
    used: set[str] = set()
    everywhere = {*given, *surnames}
    surnames = {name: kind for name, kind in (second | surnames).items() if name not in given}
    known = {x.lower() for x in (*given, *surnames)}
    new = {}
    for name, kind in sorted(given.items()):
        new[name] = _free(_given(name, kind, surrogates), name, known, used)
    for name, (script, gender) in sorted(surnames.items()):
        ending = "а" if script == "cyrillic" and gender == "f" else ""
        base = name[:-1] if ending and name.endswith("а") else name
        chosen = _combined(SURNAMES[script], surrogates, "surname", base, ending)
        new[name] = _free(chosen, base, known, used)
    for begin, end in _mentions(text, everywhere):
        name = text[begin:end]
        found.append((begin, end, "given_name" if name in given else "surname", name))
    return [(b, e, kind, new[name]) for b, e, kind, name in found]


def replace(text: str, surrogates: Surrogates, values: bool = True) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with surrogates, and (kind, begin, length) of each entity of the original."""
    spans = _people(text, surrogates)
    if values:
        matches = [(*m.span(m.lastgroup), m.lastgroup, m[m.lastgroup]) for m in ENTITIES.finditer(text)]
        known = {value.lower() for *_, value in matches}
        used: set[str] = set()
        new: dict[tuple[str, str], str] = {}
        for begin, end, kind, value in matches:
            if (kind, value) not in new:
                new[kind, value] = _different(kind, value, surrogates, known, used)
            spans.append((begin, end, kind, new[kind, value]))
    out, entities, done = [], [], 0
    for begin, end, kind, other in sorted(spans, key=lambda s: (s[0], -s[1])):
        if begin >= done:
            out += [text[done:begin], other]
            entities.append((kind, begin, end - begin))
            done = end
    return ("".join([*out, text[done:]]) if entities else text), entities


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text``, and the column ``entities`` (kind, start, length).

    Positions are characters of the original. Other columns, null texts and texts without personal
    data stay as they are. ``key`` decides all surrogates; keep it secret.
    """
    names = docs.columns
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields),
                        "entities array<struct<kind: string, start: int, length: int>>"])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))
    special = np.isin(np.arange(256), list(b"0123456789@=:"))
    at = names.index(text)

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key.encode())
        for batch in batches:
            for begin, end, data, offsets in slices(batch.column(at)):
                part = batch.slice(begin, end - begin)
                marked = np.diff(np.append(0, np.cumsum(special[data]))[offsets]) > 0
                changed = [(t, []) if t is None else replace(t, surrogates, bool(m)) for t, m in zip(part.column(at).to_pylist(), marked)]
                columns = [*part.columns, pa.array([[dict(zip(("kind", "start", "length"), e)) for e in x] for _, x in changed], kind)]
                columns[at] = pa.array([t for t, _ in changed], part.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "entities"])

    return docs.mapInArrow(change, schema)
