"""Secret scans against plain regular expressions, on texts, keys and tokens made up for the tests."""

import hashlib
import random
import re
import zlib

import pytest

from blotter.llm import credentials
from blotter.llm.credentials import BASE58, BASE62, secret_spans

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
PARTS = ["password", "PassWd", "SECRET", "token", "api_key", "ApiKey", "=", ": ", " ", "'", '"', "AKIA", "AKIA7",
         "ABCDEFGH0123", "0123456789abcdef", "deadbeef", "f", "é漢", "ſecret", "\n", "x.y_z", "ghp_", "𝔘"]


def plain_spans(text):
    """The basic kinds by searching the whole text once for each."""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_basic_kinds_equal_a_plain_search():
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 40))) for _ in range(3000)]
    for text in [*texts, "token=" * 5000, "ab" * 50_000, "secretoken: abcdef", "password = password = abcdefg"]:
        assert secret_spans(text) == plain_spans(text)
    assert sum(map(len, map(plain_spans, texts))) > 1000


def checked_token(prefix, body):
    """A made-up token with a right checksum."""
    crc, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        crc, digits = crc // 62, BASE62[crc % 62] + digits
    return prefix + body + digits


def wallet_key(data):
    """A made-up extended key: version bytes, the data and a checksum."""
    data = bytes.fromhex("0488ade4") + data
    number = int.from_bytes(data + hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4], "big")
    text = ""
    while number:
        number, digit = divmod(number, 58)
        text = BASE58[digit] + text
    return text


def bech32_key(values):
    """A made-up key in Bech32: the remainder of prefix and data, with room for it, is the checksum."""
    letters, prefix, polymod = credentials.BECH32, "age-secret-key-", 1
    body = "".join(letters[v] for v in values)
    for v in [*(ord(c) >> 5 for c in prefix), 0, *(ord(c) & 31 for c in prefix), *values, 0, 0, 0, 0, 0, 0]:
        top, polymod = polymod >> 25, (polymod & 0x1FFFFFF) << 5 ^ v
        for bit, factor in enumerate(credentials.BECH32_GENERATOR):
            polymod ^= factor if top >> bit & 1 else 0
    polymod ^= 1
    return (prefix + "1" + body + "".join(letters[polymod >> 5 * (5 - n) & 31] for n in range(6))).upper()


@pytest.mark.parametrize("kind, token", [
    ("github", checked_token("ghp_", "MadeUpForThisTest0123456789abc")),
    ("npm", checked_token("npm_", "AnotherOneMadeUpForTests012345")),
    ("wallet", wallet_key(bytes(range(74)))),
    ("age", bech32_key([n % 32 for n in range(52)])),
])
def test_tokens_with_a_checksum(kind, token):
    assert (kind, 3, 3 + len(token)) in secret_spans(f"é: {token}, and so on")
    wrong = token[:-8] + ("2" if token[-8] != "2" else "3") + token[-7:]
    assert not [s for s in secret_spans(f"é: {wrong}") if s[0] == kind]


def test_one_row_for_every_document(frame):
    rows = [(1, None), (2, ""), (None, "token: abcdef"), (3, "token: abcdef"), (3, "token: abcdef"), (4, "no " * 90_000)]
    docs = frame(rows)
    found = sorted((r.doc_id or 0, [tuple(s) for s in r.secrets]) for r in credentials.find_secrets(docs).collect())
    one = [("assign", 0, 13)]
    assert found == [(0, one), (1, []), (2, []), (3, one), (3, one), (4, [])]
    assert credentials.find_secrets(docs.limit(0)).collect() == []
