"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Exact patterns find the well-formed cases.  A character tagger reads every text as
well and adds what patterns miss, such as a card number that follows a phone
number, which a pattern takes for one long number.
"""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.llm import tagger
from changemart.llm.tagger import KINDS, Tagger
from changemart.llm.tasks import by_slices, lean_batches

Span = tuple[int, int, str]

#: Domain part of an address, matched right after its "@".
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NATIONAL = re.compile(r"[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}")
_HIDDEN_AT = re.compile(r"[A-Za-z0-9._%+-]+ ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]+")
#: Characters tagged at once.
CHARS_AT_ONCE = 1 << 20
TRAINING_WINDOWS, TRAINING_CHARS = 4000, 128


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _is_card(text: str) -> bool:
    """12 to 19 digits whose check digit is right."""
    digits = _digits(text[:40])
    if len(text) > 40 or not 12 <= len(digits) <= 19:
        return False
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _emails(text: str) -> list[Span]:
    """Addresses from left to right, found from each "@" so that long words cost no more."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        end = _DOMAIN.match(text, at + 1) if start < at else None
        if end:
            found.append((start, end.end(), "email"))
        free = end.end() if end else at + 1
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by start and kind; matches that fail a check are dropped."""
    found = _emails(text)
    digit = _DIGIT.search(text)
    if not digit:
        return found
    found += [(m.start(), m.end(), "ip") for m in _IP.finditer(text, digit.start()) if _is_ip(m[0])]
    found += [(m.start(), m.end(), "card") for m in _CARD.finditer(text, digit.start()) if _is_card(m[0])]
    if "+" in text:
        found += [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _plausible(text: str, kind: str) -> bool:
    """Whether a tagged span can be what it is taken for."""
    if kind == "card":
        return _is_card(text)
    if kind == "ip":
        return bool(_IP.fullmatch(text)) and _is_ip(text)
    if kind == "phone":
        marked = text[0] in "+(" and text.count("(") == text.count(")")
        return 9 <= len(_digits(text)) <= 15 and (marked or bool(_NATIONAL.fullmatch(text)))
    return bool(_DOMAIN.search(text.partition("@")[2])) or bool(_HIDDEN_AT.match(text))


def added_spans(text: str, tagged: list[Span], known: list[Span]) -> list[Span]:
    """Tagged spans that are plausible and touch no span of the exact patterns."""
    added, next_known = [], 0
    for start, end, kind in tagged:
        while start < end and text[start] in " ,;:\n\t":
            start += 1
        while end > start and text[end - 1] in " ,;:.\n\t(":
            end -= 1
        while next_known < len(known) and known[next_known][1] <= start:
            next_known += 1
        clear = all(e <= start or s >= end for s, e, _ in known[next_known:][:8])
        if start < end and clear and _plausible(text[start:end], kind):
            added.append((start, end, kind))
    return added


def find(texts: list[str], model: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each whole text its pattern spans, and all its spans."""
    results, first, size = [], 0, 0
    for last, text in enumerate(texts, 1):
        size += len(text)
        if size >= CHARS_AT_ONCE or last == len(texts):
            group = texts[first:last]
            for one, tagged in zip(group, tagger.tag(model, group)):
                known = pattern_spans(one)
                more = added_spans(one, tagged, known) if tagged else []
                results.append((known, sorted(known + more, key=lambda s: (s[0], KINDS.index(s[2]))) if more else known))
            first, size = last, 0
    return results


def labelled_windows(count: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Made-up text windows with the tag of every character, for training.

    Words of random letters surround numbers that are nobody's, and addresses,
    card and phone numbers in many spellings, some right beside each other.
    """
    rng = random.Random(seed)
    letters = "etaoinshrdlucmfwygpbvkxqjzéèñüßçó"
    pick = rng.choice
    number = lambda size: f"{rng.randrange(10**size):0{size}d}"

    def word() -> str:
        made = "".join(letters[min(int(rng.expovariate(1 / 7)), len(letters) - 1)] for _ in range(rng.randrange(1, 12)))
        return pick((made, made, made, made.capitalize(), made.upper())) + pick(("", "", "", ",", ".", "!", ":", "|", "*"))

    def plain() -> str:
        if rng.random() > 0.25:
            return word()
        return pick((number(rng.randrange(1, 12)), f"{number(2)}.{number(2)}", f"{number(4)}-{number(2)}-{number(2)}", f"${number(3)}", f"+{number(1)}", f"({number(2)})", f"v{number(1)}.{number(1)}.{number(1)}", word() + number(3), "@" + word()))

    def personal() -> tuple[str, str]:
        kind = pick(KINDS)
        bare = lambda: "".join(c for c in word() if c.isascii() and c.isalpha()).lower() or "ab"
        if kind == "email":
            name = bare() + pick(("", "." + number(2), "_" + bare(), "+" + bare()))
            host = bare() + pick(("", number(1))) + pick(("", ".example"))
            at, dot = pick((("@", "."), ("@", "."), ("@", "."), (" (at) ", " (dot) "), ("[at]", ".")))
            return name + at + host.replace(".", dot) + dot + pick(("com", "org", "net")), kind
        if kind == "ip":
            return ".".join(str(rng.randrange(256)) for _ in range(4)), kind
        if kind == "card":
            gap = pick(("", "", " ", "-"))
            return gap.join(number(4) for _ in range(4)), kind
        a, b, c = number(3), number(3), number(4)
        return pick((f"+1 ({a}) {b}-{c}", f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"+{number(2)} {a} {b} {c}", f"+1-{a}-{b}-{c}", f"+{number(2)}{a}{b}{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}")), kind

    size = TRAINING_CHARS
    codes, gold = np.empty((count, size), np.uint8), np.zeros((count, size), np.int8)
    text, tags = [], []
    length, made = 0, 0
    while made < count:
        piece, kind = personal() if rng.random() < 0.12 or (tags and tags[-1][-1] and rng.random() < 0.3) else (plain(), "")
        first = 2 * KINDS.index(kind) + 1 if kind else 0
        text.append(piece + pick((" ", " ", " ", " ", "\n")))
        tags.append([first] + [first + bool(first)] * (len(piece) - 1) + [0] if piece else [0])
        tags[-1][-1] = 0
        length += len(text[-1])
        if length >= size:
            codes[made] = tagger.char_codes("".join(text))[:size]
            gold[made] = np.concatenate(tags)[:size]
            text, tags, length, made = [], [], 0, made + 1
    return codes, gold


@lru_cache(maxsize=1)
def trained() -> Tagger:
    """The tagger, trained once per process from made-up labelled text."""
    return tagger.train(*labelled_windows(TRAINING_WINDOWS))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document the number of pattern spans of each kind, their digest, and all ``spans``.

    Spans read ``kind:start:end`` in characters, by start.  Null and empty texts
    have none.  Repeated rows are read alike; other columns are not read.
    """
    model = trained()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = find([text or "" for text in batch.column(1).to_pylist()], model)
        counts = [pa.array([sum(s[2] == kind for s in known) for known, _ in found], pa.int64()) for kind in KINDS]
        digests = [hashlib.sha256(_listed(known).encode()).hexdigest() for known, _ in found]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array([_listed(spans) for _, spans in found], pa.string())],
            [id_column, *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"],
        )

    kind = docs.schema[id_column].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return lean_batches(docs).select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(
        by_slices(work), f"`{id_column}` {kind}, {counts}, base_sha256 string, spans string"
    )


def _masked(text: str, spans: list[Span]) -> str:
    parts, free = [], 0
    for start, end, kind in spans:
        if start >= free:
            parts += (text[free:start], f"<{kind}>")
        free = max(free, end)
    return "".join([*parts, text[free:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, ``<email>``.

    ``n_chars``, where there is such a column, follows the new text.  Null texts stay null.
    """
    model = trained()

    def mask(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        found = find([text or "" for text in values], model)
        return pa.array([text and _masked(text, spans) for text, (_, spans) in zip(values, found)], pa.string())

    masked = lean_batches(docs).withColumn("text", F.arrow_udf(mask, "string").asNondeterministic()(F.col("text")))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked
