"""Personal data, found by expanding anchors.

One pass of an Aho-Corasick automaton stops at the few characters and words that can
belong to personal data: at-signs, plus signs, digits, schemes and words such as
``account``. Around each stop a local parser takes the longest run of characters the
kind allows, finds its matches in that run and validates them. A match cannot leave its
run, so the result is the same as if the whole text had been searched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]

HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://[^\s\"'<>]+")
ACCOUNT = re.compile(r"(?i:account|iban|password|secret|token|api[_-]?key)[\s:=#\"']{1,8}([A-Za-z0-9_+/-]*[0-9][A-Za-z0-9_+/-]*)")
#: An international account number, also printed in groups; capitals after it may be other words.
GROUPED = re.compile(r"(?i:account|iban)[\s:=#\"']{1,8}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})")

LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
IP_CHARS = frozenset("0123456789.")
CARD_CHARS = frozenset("0123456789 -")
ACCOUNT_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_+/-")
SCHEME_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+.-")
CUES = ("account", "iban", "password", "secret", "token", "api_key", "api-key", "apikey")

Span = tuple[int, int, int]  # start, kind's place in KINDS, end


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_check_digits(number: str) -> bool:
    """Whether an international account number leaves 1 when divided by 97, letters counting from 10."""
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def grouped_account(text: str, at: int) -> tuple[int, int] | None:
    """The longest valid international account number after the cue at ``at``, made of whole groups."""
    if m := GROUPED.match(text, at):
        for end in range(m.end(), m.start(1) + 14, -1):
            number = text[m.start(1): end].replace(" ", "")
            if len(number) < 15:
                break
            if text[end - 1] != " " and text[end: end + 1] not in ACCOUNT_CHARS and passes_check_digits(number):
                return m.start(1), end
    return None


def run_before(text: str, at: int, chars: frozenset, floor: int = 0) -> int:
    """Where the run of ``chars`` that ends before ``at`` starts, ``floor`` at the earliest."""
    while at > floor and text[at - 1] in chars:
        at -= 1
    return at


def around(text: str, at: int, chars: frozenset) -> tuple[int, int]:
    """The longest run of ``chars`` that holds position ``at``."""
    start, end = run_before(text, at, chars), at
    while end < len(text) and text[end] in chars:
        end += 1
    return start, end


def addresses(text: str, start: int, end: int) -> Iterator[Span]:
    """IP addresses in a run of digits and dots: every four numbers in a row, if none is over 255."""
    for m in DOTTED.finditer(text, start, end):
        numbers, at = m[0].split("."), m.start()
        for i in range(0, len(numbers) - 3, 4):
            length = len(".".join(numbers[i: i + 4]))
            if all(len(n.lstrip("0")) <= 3 and int(n[-3:]) <= 255 for n in numbers[i: i + 4]):
                yield at, 1, at + length
            at += length + 1


def automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for cue, kind in [("@", "@"), ("+", "+"), ("://", ":"), *((d, "0") for d in "0123456789")]:
        found.add_word(cue, (kind, len(cue)))
    for cue in CUES:
        for word in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(word, ("a", len(cue)))
    found.make_automaton()
    return found


def find_spans(text: str, cues) -> list[Span]:
    """All spans of ``text``, by start and then kind."""
    spans: list[Span] = []
    done = dict.fromkeys(KINDS, 0)  # where each kind's last run ended
    for last, (cue, length) in cues.iter(text):
        at = last - length + 1
        if cue == "0":
            if at >= done["ip"]:
                start, end = around(text, at, IP_CHARS)
                done["ip"] = end
                if text.count(".", start, end) >= 3:
                    spans += addresses(text, start, end)
            if at >= done["card"]:
                start, end = around(text, at, CARD_CHARS)
                done["card"] = end
                if end - start >= 12:
                    for m in CARD.finditer(text, start, end):
                        digits = m[0].replace(" ", "").replace("-", "")
                        if 12 <= len(digits) <= 19 and passes_luhn(digits):
                            spans.append((m.start(), 2, m.end()))
        elif cue == "@":
            start = run_before(text, at, LOCAL_CHARS, done["email"])
            if start < at and (m := HOST.match(text, at + 1)):
                spans.append((start, 0, m.end()))
                done["email"] = m.end()
        elif cue == "+":
            if m := PHONE.match(text, at):
                if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                    spans.append((at, 3, m.end()))
        elif cue == ":" and at >= done["url"]:
            start = run_before(text, at, SCHEME_CHARS, done["url"])
            while start < at and not text[start].isalpha():
                start += 1
            if m := URL.match(text, start):
                spans.append((start, 4, m.end()))
                done["url"] = m.end()
        elif cue == "a" and at >= done["account"]:
            if number := grouped_account(text, at):
                spans.append((number[0], 5, number[1]))
                done["account"] = number[1]
            elif m := ACCOUNT.match(text, at):
                if m.end() - m.start(1) >= 6:
                    spans.append((m.start(1), 5, m.end()))
                    done["account"] = m.end()
    return sorted(spans)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text of ``docs`` (doc_id, text).

    Emails, IP addresses (parts up to 255), card numbers (12 to 19 digits that pass the
    Luhn check) and phone numbers (a plus sign and 9 to 15 digits) are the base kinds.
    URLs and labelled account numbers or keys are listed besides. A null text is empty
    and has no spans. Other columns are ignored.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone``, ``base_sha256`` over the list of
    base spans, and ``spans``: ``kind:start:end`` joined by commas, in code points.
    """
    names = ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cues = automaton()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = find_spans(text.as_py(), cues)
                base = [s for s in spans if s[1] < len(BASE_KINDS)]
                kinds = [s[1] for s in base]
                rows.append((*(kinds.count(k) for k in range(len(BASE_KINDS))), sha256(listed(base).encode()).hexdigest(), listed(spans)))
            columns = list(zip(*rows)) or [[]] * (len(names) - 1)
            types = [pa.int64()] * len(BASE_KINDS) + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], names=names)

    schema = ", ".join(["doc_id long", *(f"n_{k} long" for k in BASE_KINDS), "base_sha256 string", "spans string"])
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)
