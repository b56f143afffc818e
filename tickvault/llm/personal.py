"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Plain identifiers are found in the text as it stands.  A transducer then rewrites
disguises — look-alike characters, spelled digits, "(at)" and "dot" — while it
records where each rewritten part came from.  What the same detectors find only in
the rewritten text maps back to characters of the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.arrays import read_table

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: Digits as words in English, German, French and Spanish, from 0 on.
SPELLED = ("zero null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres", "four vier quatre cuatro",
           "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho", "nine neun neuf nueve")
#: Cyrillic and Greek letters that look like the Latin letters below them.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅοινΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdhqwABEKMHOPCTXIJSoivABEZHIKMNOPTYX", strict=True))
#: Full-width forms of the printable ASCII characters, and mathematical digits.
LOOK_ALIKES |= {chr(0xFEE0 + c): chr(c) for c in range(33, 127)}
LOOK_ALIKES |= {chr(0x1D7CE + i): str(i % 10) for i in range(50)}

_VALUE = {word: str(digit) for digit, words in enumerate(SPELLED) for word in words.split()}
_WORD = "|".join(sorted(_VALUE, key=len, reverse=True))
_DISGUISE = re.compile(
    rf"""(?P<alike>[{"".join(LOOK_ALIKES)}])
    |(?P<at>(?<!\s)\s*[(\[{{<]\s*(?:at|@)\s*[)\]}}>]\s*|(?<=\w)\s+at\s+(?=[\w-]+(?:\s+dot\s+|\s*[(\[{{<]\s*dot)))
    |(?P<dot>(?<!\s)\s*[(\[{{<]\s*(?:dot|\.)\s*[)\]}}>]\s*|(?<=\w)\s+dot\s+(?=\w))
    |(?P<plus>\bplus\s+(?=(?:{_WORD}|[0-9])\b))
    |(?P<digits>\b(?:{_WORD})(?:[\x20-](?:{_WORD}))+\b)
    |(?P<digit>\b(?:{_WORD})\b(?=\s*(?:dot|[(\[])|[\x20-][0-9])|(?:(?<=[0-9][\x20-])|(?<=dot\x20))(?:{_WORD})\b)""", re.I | re.X)
#: Signs of a disguise; a text with none of them is not rewritten.
_ALIKE = re.compile(f"[{''.join(LOOK_ALIKES)}]")
_BRACKETED = re.compile(r"[(\[{<]\s*(?:at|@|dot|\.)\s*[)\]}>]", re.I)
#: Words for digits that are not articles as well.
_DIGIT_WORDS = frozenset(_VALUE) - {"un", "uno", "eins"}
#: Last part of an address disguised by bare words only; other words around "at" and "dot" are plain prose.
_ENDINGS = frozenset("com org net edu gov info biz io co eu de fr es uk us ca ch at it nl be ru jp cn in br au mil int test example".split())

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """Identifiers written openly: start, end, kind.  Matches of one kind never overlap."""
    found, at, end = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (match := _DOMAIN.match(text, at + 1)):
            end = match.end()
            found.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
    if not _DIGIT.search(text):
        return found
    found += [(*x.span(), "ip") for x in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in x[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((*match.span(), "card"))
    if "+" in text:
        found += [(*x.span(), "phone") for x in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(x[0])) <= 15]
    return found


def reveal(text: str) -> tuple[str, list[int], list[tuple[int, int, str]]]:
    """The text without disguises; where its parts begin, and for each part its source range and disguise.

    That is "sign" for brackets and look-alikes, "word" for bare words, and empty for text left as it is.
    """
    parts, begins, sources, size, done = [], [], [], 0, 0

    def put(value: str, start: int, end: int, disguise: str) -> None:
        nonlocal size
        if value:
            parts.append(value)
            begins.append(size)
            sources.append((start, end, disguise))
            size += len(value)

    for match in _DISGUISE.finditer(text):
        put(text[done:match.start()], done, match.start(), "")
        if match.lastgroup in ("digits", "digit"):
            for word in re.finditer(r"\w+", match[0]):
                put(_VALUE[word[0].lower()], match.start() + word.start(), match.start() + word.end(), "word")
        else:
            value = {"at": "@", "dot": ".", "plus": "+"}.get(match.lastgroup) or LOOK_ALIKES[match[0]]
            put(value, *match.span(), "sign" if match.lastgroup == "alike" or match[0].strip()[0] in "([{<" else "word")
        done = match.end()
    put(text[done:], done, len(text), "")
    return "".join(parts), begins, sources


def disguised_spans(text: str, plain: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Identifiers that only the revealed text shows in full, in source offsets."""
    lower = text.lower()
    if not (not text.isascii() and _ALIKE.search(text) or _BRACKETED.search(text) or " dot " in lower
            or not _DIGIT_WORDS.isdisjoint(re.split(r"[ -]", lower))):
        return []
    revealed, begins, sources = reveal(text)
    found = []
    for start, end, kind in plain_spans(revealed):
        first, last = bisect_right(begins, start) - 1, bisect_right(begins, end - 1) - 1
        disguises = {x[2] for x in sources[first:last + 1]} - {""}
        if not disguises:
            continue
        ending = revealed[start:end].rpartition(".")[2].lower()
        if kind == "email" and ending not in _ENDINGS and not ("sign" in disguises and len(ending) > 1 and ending.isalpha()):
            continue
        low, high = sources[first][0], sources[last][1]
        if not sources[first][2]:
            low += start - begins[first]
        if not sources[last][2]:
            high = sources[last][0] + end - begins[last]
        if not any(a <= low and high <= b and k == kind for a, b, k in plain):
            found.append((low, high, kind))
    return found


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch.column(1):
            text = value.as_py() or ""
            plain = plain_spans(text)
            spans = [(a, KINDS.index(k), b, False) for a, b, k in plain] + \
                    [(a, KINDS.index(k), b, True) for a, b, k in disguised_spans(text, plain)]
            rows.append([{"kind": KINDS[k], "start": a, "end": b, "disguised": x} for a, k, b, x in sorted(spans)])
        yield pa.record_batch([*batch.columns, pa.array(rows, _SPANS)], ["doc_id", "text", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and every row is
    kept.  A null text has no spans.  Returns ``doc_id``, ``text`` and ``spans``: kind,
    character range (end exclusive) and whether the identifier was disguised, by
    start and then kind.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _find, "doc_id long, text string, spans array<struct<kind: string, start: long, end: long, disguised: boolean>>")


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for value in batch.column("text"):
            text = value.as_py()
            if text:
                plain = plain_spans(text)
                parts, done = [], 0
                for start, end, kind in sorted(plain + disguised_spans(text, plain)):
                    if start >= done:
                        parts += [text[done:start], f"<{kind}>"]
                    done = max(done, end)
                text = "".join([*parts, text[done:]])
            texts.append(text)
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in angle brackets; all else stays as it is."""
    return docs.mapInArrow(_mask, docs.schema)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: openly written ones by kind, and the place of all."""
    def joined(spans: str) -> str:
        return f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.withColumn("plain", F.expr("filter(spans, x -> NOT x.disguised)")).select(
        "doc_id", *(F.expr(f"cast(size(filter(plain, x -> x.kind = '{k}')) AS long)").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.expr(joined("plain")), 256).alias("base_sha256"), F.expr(joined("spans")).alias("spans"))
