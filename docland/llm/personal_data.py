"""Find personal data in texts, also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found in the text
as it stands.  Then the text is rewritten step by step: look-alike letters become
ASCII, spelled digits become figures, and "at" and "dot" become signs.  Every
rewritten character remembers the stretch of source characters that it stands
for, so what is found in the rewritten text can be pointed out in the source.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.runtime import read_table

#: Kinds of personal data, in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")

_MAIL_NAME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _mails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, looked for from each @ outwards, which long texts without one don't slow down."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _MAIL_NAME:
            start -= 1
        host = _MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Undisguised personal data in order, as start, kind and end in characters."""
    found = [Span(start, 0, end) for start, end in _mails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.group().split(".")):
            found.append(Span(match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = _digits(match.group())
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(Span(match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_digits(match.group())) <= 15:
                found.append(Span(match.start(), 3, match.end()))
    return sorted(found)


# Cyrillic and Greek letters that look like Latin ones, each above its likeness.
_LETTERS = str.maketrans(
    "аеорсухіјѕһԁԛԝАВЕКМНОРСТХУІЈЅαονιΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijshdqwABEKMHOPCTXYIJSaoviABEZHIKMNOPTYX")
# Dashes, and characters without width, which are dropped.
_SIGNS = str.maketrans("‐‑‒–—−", "------", "­​‌‍⁠﻿")

#: Digits as spelled in English, German, French and Spanish.
SPELLED_DIGITS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4",
    "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4",
    "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4",
    "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}

_DIGIT_WORD = "(?:" + "|".join(sorted(SPELLED_DIGITS, key=len, reverse=True)) + ")"
# Groups of spelled digits may stand in brackets.
_SPELLED = re.compile(
    rf"\b(?:plus[ -][(\[{{<]?)?{_DIGIT_WORD}(?:[ ,()\[\]{{}}<>-]{{1,4}}{_DIGIT_WORD}){{3,}}\b", re.IGNORECASE)
# Shorter groups count next to figures.
_FEW = rf"{_DIGIT_WORD}(?:[ ,-]{{1,2}}{_DIGIT_WORD})+"
_AMONG_FIGURES = re.compile(rf"(?:(?<=[0-9][ -])|(?<=[0-9][ -]\()){_FEW}\b|\b{_FEW}(?=\)?[ -][0-9])", re.IGNORECASE)
# A number is not all ones, and "un" is too common a word to look closer for it alone.
_TELLING_DIGITS = frozenset(SPELLED_DIGITS) - {"un"}
_BETWEEN_DIGITS = str.maketrans(dict.fromkeys("-,()[]{}<>", " "))
_DOTS = ("dot", "punkt", "point", "punto")
_SIGN_WORD = rf"(?:\.|\s?[\[({{<]\s?(?:{'|'.join(_DOTS)})\s?[\])}}>]\s?|\s(?:{'|'.join(_DOTS)})\s)"
_UP_TO_THREE = rf"(?:[0-9]{{1,3}}|{_DIGIT_WORD}(?:[ ,-]{{1,2}}{_DIGIT_WORD}){{0,2}})"
_SPOKEN_IP = re.compile(rf"(?<![\w.]){_UP_TO_THREE}(?:{_SIGN_WORD}{_UP_TO_THREE}){{3}}(?!\w)", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+|[0-9.]")
_BRACKETED = re.compile(r"[\[({<]\s?(?:at|dot|punkt|point|punto)\s?[\])}>]", re.IGNORECASE)
_AT = re.compile(r"\s?[\[({<]\s?at\s?[\])}>]\s?", re.IGNORECASE)
_DOT = re.compile(r"\s?[\[({<]\s?(?:dot|punkt|point|punto)\s?[\])}>]\s?", re.IGNORECASE)
_SPOKEN_NAME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_%+-")
_SPOKEN_SIGN = re.compile(" at |@", re.IGNORECASE)
_SPOKEN_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+(?: dot [A-Za-z0-9-]++)+", re.IGNORECASE)
_SPOKEN_AT, _SPOKEN_DOT = re.compile(" at ", re.IGNORECASE), re.compile(" dot ", re.IGNORECASE)


def _spoken_mails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses with " dot " in their host, looked for from each "at" outwards, so that long runs of letters cost no more."""
    done, sign = 0, _SPOKEN_SIGN.search(text)
    while sign:
        start, first = sign.start(), None
        while True:
            end = start
            while start > done and text[start - 1] in _SPOKEN_NAME:
                start -= 1
            if start == end:
                break
            first = start
            # Another part of the name may come before a full stop or "dot".
            if start > done and text[start - 1] == ".":
                start -= 1
            elif start - 5 >= done and text[start - 5:start].lower() == " dot ":
                start -= 5
            else:
                break
        host = _SPOKEN_HOST.match(text, sign.end()) if first is not None else None
        if host:
            done = host.end()
            yield first, done
        sign = _SPOKEN_SIGN.search(text, max(sign.start() + 1, done))


@functools.lru_cache(maxsize=1)
def _look_alikes() -> dict[str, str]:
    """Characters that stand for one ASCII character, or for none."""
    table = {chr(c): chr(to) if to else "" for signs in (_LETTERS, _SIGNS) for c, to in signs.items()}
    for code in (*range(0x80, 0xD800), *range(0xF900, 0x20000)):
        plain = unicodedata.normalize("NFKC", chr(code))
        if len(plain) == 1 and plain.isascii():
            table.setdefault(chr(code), plain)
    return table


class Rewritten:
    """A text after some rewriting, with the source stretch of each of its characters."""

    def __init__(self, source: str):
        self.text, self.starts, self.ends = source, array("q", range(len(source))), array("q", range(1, len(source) + 1))

    def rewrite(self, found: re.Pattern | Callable[[str], Iterable[tuple[int, int]]], new: Callable[[str], str]) -> None:
        """Replace what is found; the new characters stand for the whole stretch."""
        spans = (m.span() for m in found.finditer(self.text)) if isinstance(found, re.Pattern) else found(self.text)
        parts, starts, ends, done = [], array("q"), array("q"), 0
        for first, end in spans:
            put = new(self.text[first:end])
            parts += [self.text[done:first], put]
            starts += self.starts[done:first] + self.starts[first:first + 1] * len(put)
            ends += self.ends[done:first] + self.ends[end - 1:end] * len(put)
            done = end
        if done:
            self.text = "".join(parts) + self.text[done:]
            self.starts, self.ends = starts + self.starts[done:], ends + self.ends[done:]


def _figures(words: str) -> str:
    sign = "+" if words[:4].lower() == "plus" else ""
    signs = SPELLED_DIGITS | dict.fromkeys(_DOTS, ".")
    return sign + "".join(signs.get(w.lower(), w if w in "0123456789." else "") for w in _WORD.findall(words))


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Personal data that only the rewritten text shows, apart from what ``plain`` covers."""
    letters = set() if text.isascii() else _look_alikes().keys() & set(text)
    lower = text.lower()
    spelled = not _TELLING_DIGITS.isdisjoint(lower.translate(_BETWEEN_DIGITS).split())
    dots = any(word in lower for word in _DOTS)
    if not (letters or spelled or dots or _BRACKETED.search(text)):
        return []
    new = Rewritten(text)
    if letters:
        new.rewrite(re.compile("[" + "".join(map(re.escape, letters)) + "]"), _look_alikes().get)
    if dots:
        new.rewrite(_SPOKEN_IP, _figures)
    if spelled:
        new.rewrite(_SPELLED, _figures)
        new.rewrite(_AMONG_FIGURES, _figures)
    new.rewrite(_AT, lambda _: "@")
    new.rewrite(_DOT, lambda _: ".")
    new.rewrite(_spoken_mails, lambda words: _SPOKEN_DOT.sub(".", _SPOKEN_AT.sub("@", words)))
    found, known, k = [], sorted(plain), 0
    taken = 0  # end of the plain spans that start before the one looked at
    for span in plain_spans(new.text):
        start, end = new.starts[span.start], new.ends[span.end - 1]
        while k < len(known) and known[k].start < end:
            taken = max(taken, known[k].end)
            k += 1
        if taken <= start:
            found.append(Span(start, span.kind, end))
    return found


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` for every row: kind, start, end and whether the span is disguised.

    Positions are in characters of the whole text, ends exclusive.  Spans are in order
    of start, then of kind.  Null and empty texts have none.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    one = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def spans(text: str) -> list[dict]:
        plain = plain_spans(text)
        both = [(span, False) for span in plain] + [(span, True) for span in disguised_spans(text, plain)]
        return [{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "disguised": hidden} for s, hidden in sorted(both)]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pa.array((spans(text.as_py()) for text in batch.column(1)), pa.list_(one))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "spans"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(found, f"doc_id {kind}, spans array<struct<kind string, start long, end long, disguised boolean>>")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents.

    The counts and ``base_sha256`` are of plain spans; ``spans`` lists the disguised
    ones as well, and ``n_disguised`` counts those.
    """
    found = personal_data(read_table(spark, tables_dir, "documents"))
    found = found.withColumn("plain", F.filter("spans", lambda s: ~s["disguised"]))

    def listed(column: str):
        return F.concat_ws(",", F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str):
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("plain"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"), (F.size("spans") - F.size("plain")).cast("long").alias("n_disguised"))
