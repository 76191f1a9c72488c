"""Personal data in texts, also where it is disguised.

Each text is read twice. First as it stands. Then small transducers rewrite common disguises: look-alike letters and
digits become ASCII, digits spelled as words become digits, and bracketed or spelled "at" and "dot" become signs. The
same detectors read the rewritten text, and an alignment maps what they find back to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from functools import cache
from string import ascii_letters

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.llm.common import read_corpus

KINDS = ("email", "ip", "card", "phone")

# These find the part after the first sign; the part before it is read backwards, so that a long run of letters or
# digits is read once and not once per character.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LAST_PARTS = re.compile(r"\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = frozenset("0123456789")
_LOCAL = _DIGITS | frozenset(ascii_letters + "._%+-")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("АВЕЅІЈКМНОРСТХУаеѕіјорсухΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
                      "ABESIJKMHOPCTXYaesijopcyxABEZHIKMNOPTYXo"))
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9"}

_WORD = "|".join(DIGIT_WORDS)
# Spelled "at" counts only before a name with a spelled "dot": plain prose is full of the word.
_SPELLED_DOT = r"[A-Za-z0-9-]+\s*(?:[\[({<]\s*(?:dot|punkt|punto|point)\s*[\])}>]|\sdot\s)"
# White space counts from its first character only: a long run of it is read once, not once per character.
_OPEN = r"(?:(?<!\s)\s++)?[\[({<]\s*+"
_DISGUISES = re.compile(
    rf"(?P<digits>\b(?:{_WORD})(?:[ -]?\b(?:{_WORD}|[0-9]+)\b)+|(?<=\sdot\s)(?:{_WORD})\b|\b(?:{_WORD})(?=\sdot\s))"
    r"|(?P<plus>\bplus\s+(?=(?:%s|[0-9])\b))" % _WORD +
    r"|(?P<at>" + _OPEN + r"(?:at|@)\s*[\])}>]\s*|(?<!\s)\s++at\s+(?=" + _SPELLED_DOT + r"))"
    r"|(?P<dot>" + _OPEN + r"(?:dot|punkt|punto|point|\.)\s*[\])}>]\s*|(?<=[A-Za-z0-9])\s+dot\s+(?=[A-Za-z0-9]))"
    r"|(?P<hidden>[\u00AD\u200B-\u200D\u2060\uFEFF]+)", re.IGNORECASE)
# One of these stands in every text that holds a disguise. In small letters each begins with fixed characters, which are
# quick to look for.
_HINTS = [re.compile(hint) for hint in (
    r"[\[({<]\s*(?:at|@|dot|punkt|punto|point|\.)\s*[\])}>]", r"dot\s", rf"plus\s+(?:{_WORD}|[0-9])",
    *(rf"{word}[ -](?:{_WORD}|[0-9])" for word in DIGIT_WORDS))]
_HIDDEN = re.compile(r"[\u00AD\u200B-\u200D\u2060\uFEFF]")
_DIGIT_WORD = re.compile(rf"{_WORD}|[0-9]+", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _reach_back(text: str, position: int, floor: int, allowed: frozenset[str]) -> int:
    """The start of the run of ``allowed`` characters that ends at ``position``, not before ``floor``."""
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of identifiers written in the open: leftmost matches, without overlaps per kind."""
    found = []
    end = 0
    for match in _DOMAIN.finditer(text):
        start = _reach_back(text, match.start(), end, _LOCAL)
        if start < match.start():
            end = match.end()
            found.append((start, end, "email"))
    position = end = 0
    while match := _LAST_PARTS.search(text, position):
        start = _reach_back(text, match.start(), end, _DIGITS)
        position = match.start() + 1
        if start < match.start():
            position = end = match.end()
            parts = [part.lstrip("0") or "0" for part in text[start:end].split(".")]
            if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                found.append((start, end, "ip"))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = _NOT_DIGIT.sub("", match[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((*match.span(), "card"))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
                found.append((*match.span(), "phone"))
    return found


@cache
def _lookalikes() -> dict[str, str]:
    """Look-alikes, digits of every script and styled Latin letters, each with its ASCII character."""
    table = dict(LOOKALIKES)
    for code in (*range(0x370, 0x2100), *range(0xA620, 0xABFF), *range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)):
        char = chr(code)
        digit = unicodedata.decimal(char, None)
        plain = str(digit) if digit is not None else unicodedata.normalize("NFKC", char)
        if len(plain) == 1 and plain.isascii() and plain.isprintable() and plain != " ":
            table[char] = plain
    return table


def _may_be_disguised(text: str) -> bool:
    """Whether the text may hold a disguise; never false if it does."""
    lowered = text.lower()
    if not text.isascii():
        if _HIDDEN.search(text):
            return True
        # Patterns that ignore case take these for i and s.
        lowered = text.replace("\u0130", "i").lower().replace("\u0131", "i").replace("\u017F", "s")
    return any(hint.search(lowered) for hint in _HINTS)


def undisguised(text: str) -> tuple[str, list[int], list[int], list[int]] | None:
    """The rewritten text with its alignment, or None if the text holds no disguise.

    The alignment lists the pieces of the rewritten text: where each starts there, where it starts in the source, and
    where its source ends. Copied pieces keep their inner offsets; a rewritten piece stands for its whole source.
    """
    swapped = text
    if not text.isascii():
        table = _lookalikes()
        for char in set(text) & table.keys():
            swapped = swapped.replace(char, table[char])
    if swapped is text and not _may_be_disguised(text):
        return None
    parts, at, source, ends = [], [], [], []
    length = done = 0

    def add(piece: str, start: int, end: int) -> None:
        nonlocal length
        if piece:
            parts.append(piece)
            at.append(length)
            source.append(start)
            ends.append(end)
            length += len(piece)

    for match in _DISGUISES.finditer(swapped):
        add(swapped[done:match.start()], done, match.start())
        if match.lastgroup == "digits":
            for word in _DIGIT_WORD.finditer(swapped, *match.span()):
                add(DIGIT_WORDS.get(word[0].lower(), word[0]), *word.span())
        else:
            add({"plus": "+", "at": "@", "dot": ".", "hidden": ""}[match.lastgroup], *match.span())
        done = match.end()
    add(swapped[done:], done, len(swapped))
    return "".join(parts), at, source, ends


def disguised_spans(text: str) -> list[tuple[int, int, str]]:
    """Identifiers that show only once disguises are undone, as spans of the source text."""
    rewritten = undisguised(text)
    if rewritten is None:
        return []
    clear, at, source, ends = rewritten

    def origin(position: int, last: bool) -> int:
        """Where the character at ``position`` starts in the source or, if ``last``, where it ends."""
        piece = bisect_right(at, position) - 1
        width = (at[piece + 1] if piece + 1 < len(at) else len(clear)) - at[piece]
        if width == ends[piece] - source[piece]:
            return source[piece] + position - at[piece] + last
        return ends[piece] if last else source[piece]

    return [(origin(start, False), origin(end - 1, True), kind) for start, end, kind in plain_spans(clear)]


def without_overlaps(spans: list[tuple[int, int, str]], clear: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The ``spans`` that share no character with one of ``clear`` of their kind; those do not overlap each other."""
    ends = {kind: sorted((end, start) for start, end, other in clear if other == kind) for kind in KINDS}

    def overlaps(start: int, end: int, kind: str) -> bool:
        following = bisect_right(ends[kind], start, key=lambda span: span[0])
        return following < len(ends[kind]) and ends[kind][following][1] < end

    return [span for span in spans if not overlaps(*span)]


def join_spans(spans: list[tuple[int, int, str]], kinds: tuple[str, ...] = KINDS) -> str:
    """``kind:start:end`` by start, then by order of kinds, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in
                    sorted(spans, key=lambda s: (s[0], kinds.index(s[2]), s[1])))


def find_personal_data(text: Column) -> Column:
    """Personal data of each text, as a struct.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` count identifiers in the open, ``open_spans`` lists them, and
    ``spans`` adds disguised ones that overlap no open one of their kind. Offsets are code points, ends exclusive.
    A null text counts as empty. Texts are scanned whole and one by one; no row depends on another.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, open_spans string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            clear = plain_spans(text)
            more = without_overlaps(disguised_spans(text), clear)
            counts = [sum(s[2] == kind for s in clear) for kind in KINDS]
            rows.append((*counts, join_spans(clear), join_spans(clear + more)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "open_spans", "spans"])

    return scan(text)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document of the corpus."""
    found = read_corpus(spark, data_dir, "documents").select("doc_id", find_personal_data(F.col("text")).alias("found"))
    return found.select("doc_id", "found.n_email", "found.n_ip", "found.n_card", "found.n_phone",
                        F.sha2(F.col("found.open_spans"), 256).alias("base_sha256"), "found.spans")
