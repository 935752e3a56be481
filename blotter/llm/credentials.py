"""Secrets in texts: passwords that are assigned, access keys, and tokens that carry a checksum.

An Aho-Corasick automaton finds every place where a secret may start in one pass over the text. Only
there is a regular expression tried, anchored at the place. Tokens whose format embeds a checksum
count only if it is right, so strings that merely look like one are left alone.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Coefficients of the Bech32 checksum's generator.
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Every hexadecimal digit reads 0 in a copy of the text, so that 24 of them are a keyword too.
HEX_AS_ZERO = bytes(ord("0") if chr(b) in "0123456789abcdef" else ord("-") for b in range(256))


def _crc_in_base62(token: str) -> bool:
    """The last six characters are the CRC-32 of those between the prefix and them."""
    body, check = token[token.index("_") + 1:-6], token[-6:]
    crc, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits = BASE62[digit] + digits
    return digits == check


def _base58check(token: str) -> bool:
    """The last four bytes are the start of a double SHA-256 of those before."""
    number = 0
    for c in token:
        number = number * 58 + BASE58.index(c)
    data = number.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _bech32(token: str) -> bool:
    """The last six characters make the polynomial of prefix and data leave the remainder 1."""
    prefix, data = token.lower().rsplit("1", 1)
    values = [*(ord(c) >> 5 for c in prefix), 0, *(ord(c) & 31 for c in prefix), *map(BECH32.index, data)]
    rest = 1
    for value in values:
        top, rest = rest >> 25, (rest & 0x1FFFFFF) << 5 ^ value
        for bit, factor in enumerate(BECH32_GENERATOR):
            rest ^= factor if top >> bit & 1 else 0
    return rest == 1


class Kind(NamedTuple):
    """A kind of secret: the words it starts with, its whole form, and what a match must satisfy."""

    keywords: tuple[str, ...]
    form: re.Pattern
    valid: Callable[[re.Match], bool]
    any_case: bool = False


# Spans that start together are listed in the order of the kinds.
KINDS = {
    "assign": Kind(("password", "passwd", "secret", "token", "apikey", "api_key"),
                   re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                              r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE),
                   lambda m: len(m[2]) >= 6, any_case=True),
    "access": Kind(("AKIA",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": Kind(("0" * 24,), re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    "github": Kind(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
                   lambda m: _crc_in_base62(m[0])),
    "npm": Kind(("npm_",), re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: _crc_in_base62(m[0])),
    "wallet": Kind(("xprv",), re.compile(rf"xprv[{BASE58}]{{107}}(?![{BASE58}])"), lambda m: _base58check(m[0])),
    "age": Kind(("AGE-SECRET-KEY-1",), re.compile(rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}(?![A-Z0-9])"),
                lambda m: _bech32(m[0])),
}
NAMES = [*KINDS]
ORDER = {kind: n for n, kind in enumerate(NAMES)}


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id and `secrets`, an array of (kind, start, end) in the order of
    start, then of KINDS. Positions count code points; the end is exclusive.

    Spans of one kind never overlap, those of different kinds may. NULL and empty texts have an empty
    array, as has every text without secrets; NULL and repeated ids are rows like any other, and other
    columns of `docs` aren't read, whatever their names. Texts of any length are searched as a
    whole. An empty table gives an empty table. Nothing is shuffled.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias("secrets"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    schema = rows.withColumn("secrets", F.lit(None).cast("array<struct<kind:string,start:int,end:int>>")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(text.as_py())]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))],
                                             names=[id_col, "secrets"])

    return rows.mapInArrow(run, schema)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in one text."""
    if not text:
        return []
    raw = text.encode()
    # One character per byte: the automata then work on compact text, and places are byte offsets.
    plain, digits = raw.decode("latin-1"), raw.translate(HEX_AS_ZERO).decode("latin-1")
    spans, passed = [], dict.fromkeys(KINDS, 0)
    # No keyword holds another, so those of one kind come in the order of their starts.
    for last, (length, kind) in chain(_keywords().iter(plain), _hex_run().iter(digits)):
        start = last - length + 1
        if start >= passed[kind] and (match := KINDS[kind].form.match(plain, start)):
            passed[kind] = match.end()
            if KINDS[kind].valid(match):
                spans.append((start, ORDER[kind], match.end()))
    points = _code_points(raw, {place for start, _, end in spans for place in (start, end)})
    return [(NAMES[kind], points[start], points[end]) for start, kind, end in sorted(spans)]


def _code_points(raw: bytes, places: Iterable[int]) -> dict[int, int]:
    """The number of characters before each of some byte offsets."""
    points, passed, count = {}, 0, 0
    for place in sorted(places):
        count += len(raw[passed:place].decode())
        points[place], passed = count, place
    return points


def _automaton(kinds: Iterable[str]) -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for name in kinds:
        for word in KINDS[name].keywords:
            cases = product(*({c.lower(), c.upper()} for c in word)) if KINDS[name].any_case else [word]
            for spelling in cases:
                words.add_word("".join(spelling), (len(word), name))
    words.make_automaton()
    return words


@cache
def _keywords() -> ahocorasick.Automaton:
    return _automaton(KINDS.keys() - {"hex"})


@cache
def _hex_run() -> ahocorasick.Automaton:
    return _automaton({"hex"})
