"""Personal data replaced by surrogates that keep a text natural.

Every detected entity gets a made-up value of its own kind and format, derived from a secret key: the
same entity reads the same everywhere, whatever its spelling, and two entities never become one. The
corpus's distinct entities are checked for that: where two surrogates collide, or one equals a real
entity, it is drawn again.

People are found by their titles: one or two capitalised words after Mr., Mrs., Ms., Herr, Frau or Mme.
Wherever the same text has one of these words capitalised again, with or without a title, it is
replaced too. Each word has a surrogate of its own, so "Mr. John Smith", "Mr. Smith" and "Smith" stay
one person. People whom a text never gives a title are not found.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterable, Iterator
from random import Random
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.columns import free_name
from blotter.llm.storage import store

# What counts as personal data, by kind. Where several match at a place, the first kind wins.
PATTERNS = {
    "email": r"[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|\bgh[pousr]_[A-Za-z0-9]{36}\b"
              r"|(?:(?<=password=)|(?<=api_key=)|(?<=secret=)|(?<=token=))[^\s\"',;]{6,}"
              r"|(?<=token = \")[^\s\"]{6,}",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<![\d-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}"
             r"(?![\w-])|(?<![\w+])\+\d{8,14}(?!\w)",
    "woman": r"(?:(?<=\bMrs\. )|(?<=\bMs\. )|(?<=\bFrau )|(?<=\bMme ))"
             r"[^\W\d_a-z][^\W\d_]+(?: [^\W\d_a-z][^\W\d_]+)?",
    "man": r"(?:(?<=\bMr\. )|(?<=\bHerr ))[^\W\d_a-z][^\W\d_]+(?: [^\W\d_a-z][^\W\d_]+)?",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items()))
# A word that may be part of a name.
CAPITALISED = re.compile(r"(?<!\w)[^\W\d_a-z][^\W\d_]+(?!\w)")
NAMES = ("woman", "man", "surname")
# Country codes: no code is the beginning of another.
COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
# Texts without any of these hold no entity.
HINT = re.compile(r"[0-9@]|M[rsm]|Frau|Herr|password|secret|token|api_key")

# Kinds whose surrogates may become longer, or come from a larger range.
GROWING = {"email", "secret", "ip", *NAMES}
# After this many failed draws, numbers of a fixed form count as used up.
USED_UP = 30

# Consonants and vowels of the scripts in which names can be made up.
SCRIPTS = {"latin": ("bdfgklmnprstv", "aeiou"), "greek": ("βγδκλμνπρστφ", "αεηιο"),
           "cyrillic": ("бвгдклмнпрст", "аеиоу")}


def find_entities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The distinct entities of every text: id, kind, and value in a spelling-independent form."""
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias("kind"),
                       F.lit("").alias("value"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, kinds, values = [], [], []
            for i, text in enumerate(batch.column(1)):
                for kind, value in dict.fromkeys((kind, _canonical(kind, part))
                                                 for _, parts in _mentions(text.as_py())
                                                 for kind, part in parts):
                    at.append(i)
                    kinds.append(kind)
                    values.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(kinds, pa.string()),
                 pa.array(values, pa.string())], names=[id_col, "kind", "value"])

    return rows.mapInArrow(run, rows.schema)


def replace_entities(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text",
                     count_col: str = "entities") -> DataFrame:
    """`docs` with the personal data in `text_col` replaced, and their number in `count_col`.

    Texts without personal data, NULL and empty ones included, stay as they are; other columns and
    repeated rows pass unchanged. Whoever lacks `key` cannot tell which entity a surrogate stands
    for. An extra column named like `count_col` is replaced. An empty table stays empty.
    """
    other_id, drawn = free_name(docs, "id"), free_name(docs, "draws")
    mentions = store(find_entities(docs, id_col, text_col), "entities")
    redrawn = _redrawn(store(mentions.select("kind", "value").distinct(), "entities"), key)
    name = F.concat_ws(":", "kind", "value")
    draws = store(mentions.join(redrawn, ["kind", "value"]).groupBy(id_col)
                  .agg(F.map_from_entries(F.collect_set(F.struct(name, "draw"))).alias("_draws"))
                  .select(F.col(id_col).alias(other_id), F.col("_draws").alias(drawn)), "draws")
    kept = [c for c in docs.columns if c not in (text_col, count_col)]
    rows = (docs.drop(count_col).join(draws, F.col(f"`{id_col}`").eqNullSafe(F.col(other_id)), "left")
            .select(*[f"`{c}`" for c in kept], F.col(f"`{text_col}`").alias(text_col), drawn))
    schema = rows.select(*[f"`{c}`" for c in kept], f"`{text_col}`", F.lit(0).alias(count_col)).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, draws = batch.columns[-2:]
            done = [_replace(t.as_py(), dict(d.as_py() or ()), key)
                    for t, d in zip(texts, draws, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array([t for t, _ in done], pa.string()),
                 pa.array([n for _, n in done], pa.int32())], names=schema.names)

    return rows.mapInArrow(run, schema).select(*[f"`{c}`" for c in docs.columns if c != count_col],
                                               count_col)


def _redrawn(entities: DataFrame, key: bytes) -> DataFrame:
    """The entities whose first surrogate would not do, with the number of the draw that does: no
    surrogate of a kind is given twice, and none equals a real entity of that kind. All parts of names
    count as one kind here."""

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = [_draw(k.as_py(), v.as_py(), n.as_py(), key)
                     for k, v, n in zip(*batch.columns[:3], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(drawn, pa.string())],
                                             names=["kind", "value", "draw", "surrogate"])

    group = F.when(F.col("kind").isin(*NAMES), "name").otherwise(F.col("kind")).alias("group")
    real = (entities.select(group, F.col("value").alias("surrogate")).distinct()
            .withColumn("real", F.lit(True)))
    same = Window.partitionBy("group", "surrogate").orderBy("draw", "value", "kind")
    current = entities.withColumn("draw", F.lit(0))
    while True:
        drawn = current.mapInArrow(draw, "kind string, value string, draw int, surrogate string")
        clash = (F.row_number().over(same) > 1) | F.coalesce("real", F.lit(False))
        current = store(drawn.select("*", group).join(real, ["group", "surrogate"], "left").withColumn("clash", clash)
                        .select("kind", "value", "draw", "clash"), "surrogates")
        if current.where("clash").isEmpty():
            return current.where("draw > 0").select("kind", "value", "draw")
        current = current.select("kind", "value", (F.col("draw") + F.col("clash").cast("int"))
                                 .alias("draw"))


def _mentions(text: str | None) -> list[tuple[int, list[tuple[str, str]]]]:
    """Where each mention of an entity starts, with the kind and text of its parts. Names have a part
    for each word, with a space between; all others have one."""
    if not text or not HINT.search(text):
        return []
    found = list(ENTITY.finditer(text))
    people = [(m.lastgroup, m[0].lower().split(" ")) for m in found if m.lastgroup in NAMES]
    # A word that is a surname somewhere in the text is one throughout.
    roles = {words[-1]: "surname" for _, words in people}
    for kind, words in people:
        for word in words[:-1]:
            roles.setdefault(word, kind)
    mentions, end = [], 0
    for match in [*found, None]:
        last = len(text)
        for word in CAPITALISED.finditer(text, end, match.start() if match else len(text)) if roles else ():
            kind = roles.get(word[0].lower())
            if kind and not word[0][0].islower():
                if word.start() == last + 1 and text[last] == " ":
                    mentions[-1][1].append((kind, word[0]))
                else:
                    mentions.append((word.start(), [(kind, word[0])]))
                last = word.end()
        if match:
            named = match.lastgroup in NAMES
            mentions.append((match.start(), [(roles[w.lower()], w) for w in match[0].split(" ")] if named
                             else [(match.lastgroup, match[0])]))
            end = match.end()
    return mentions


def _canonical(kind: str, mention: str) -> str:
    """Equal for all spellings of one entity. Phone numbers go without country code and leading zero,
    which not every spelling has."""
    if kind in ("card", "ssn", "phone"):
        digits = re.sub(r"\D", "", mention)
        if kind == "phone":
            digits = digits[COUNTRY.match(digits).end() if mention[0] == "+" else 0:].removeprefix("0")
        return digits
    return {"iban": mention.replace(" ", ""), "secret": mention}.get(kind, mention.lower())


def _replace(text: str | None, draws: dict[str, int], key: bytes) -> tuple[str | None, int]:
    mentions, done, end = _mentions(text), [], 0
    for start, parts in mentions:
        values = [_canonical(kind, part) for kind, part in parts]
        done += text[end:start], " ".join(
            _dress(kind, part, _draw(kind, value, draws.get(f"{kind}:{value}", 0), key))
            for (kind, part), value in zip(parts, values, strict=True))
        end = start + len(" ".join(part for _, part in parts))
    return "".join([*done, text[end:]]) if mentions else text, len(mentions)


def _draw(kind: str, value: str, draw: int, key: bytes) -> str:
    """The surrogate of an entity, in the spelling-independent form.

    Where a surrogate is as long as its entity, there may be more entities than surrogates of that
    length. So with every third draw the entity counts as two letters longer. Numbers of a fixed form
    get letters among their digits once so many draws have failed that their form must be used up.
    """
    random = Random(hmac.digest(key, f"{kind}:{draw}:{value}".encode(), hashlib.sha256))
    if kind not in GROWING and draw > USED_UP:
        return "".join(random.choice(ascii_lowercase + digits) if c.isalnum() else c for c in value)
    longer = "xx" * (draw // 3) if kind in GROWING else ""
    return GENERATORS[kind](value + longer if kind != "email" else longer + value, random)


def _dress(kind: str, mention: str, surrogate: str) -> str:
    """The surrogate in the mention's own layout: separators, or upper and lower case."""
    if kind in ("card", "ssn", "phone", "iban"):
        # What the surrogate does not cover, a country code, stays.
        whole = "".join(c for c in mention if c.isalnum())
        rest = iter(whole[:-len(surrogate)] + surrogate)
        return "".join(next(rest) if c.isalnum() else c for c in mention)
    if kind in NAMES:
        return surrogate.upper() if mention.isupper() else surrogate.title()
    return surrogate.upper() if kind == "email" and mention.isupper() else surrogate


def _alike(value: str, random: Random) -> str:
    """Characters of the same classes; hexadecimal text stays hexadecimal."""
    lower = "abcdef" if re.fullmatch(r"[0-9a-f]+", value) else "abcdefghijklmnopqrstuvwxyz"
    return "".join(random.choice("0123456789") if c.isdigit() else
                   random.choice(lower.upper() if c.isupper() else lower) if c.isalpha() else c
                   for c in value)


def _email(value: str, random: Random) -> str:
    """Domains reserved for examples, so that no surrogate reaches anybody."""
    name, _, domain = value.partition("@")
    ending = domain.rpartition(".")[2]
    return (f"{_alike(name, random)}@{_alike(domain.split('.')[0], random)}.example."
            f"{ending if ending in ('com', 'net', 'org') else 'com'}")


def _secret(value: str, random: Random) -> str:
    """Same prefix and format, but a value made mostly of symbols gets letters for them: it would
    hardly change otherwise."""
    prefix = re.match(r"AKIA|gh[pousr]_|", value)[0]
    rest = value[len(prefix):]
    drawn = [c.isalpha() or c.isdigit() for c in rest]
    if sum(drawn) < 6:
        rest = "".join(c if d else "x" for c, d in zip(rest, drawn, strict=True))
    return prefix + _alike(rest, random)


def _ip(value: str, random: Random) -> str:
    """Private addresses, or reserved ones where those run out."""
    first = 10 if value[-1].isdigit() else random.randrange(240, 255)
    return f"{first}." + ".".join(str(random.randrange(256)) for _ in range(3))


def _card(value: str, random: Random) -> str:
    """Same network digit and length; passes the Luhn check if the original does."""
    start = value[0] + _alike(value[1:-1], random)
    valid = _luhn(value) == 0
    return next(start + c for c in random.sample(digits, 10) if (_luhn(start + c) == 0) == valid)


def _luhn(digits: str) -> int:
    doubled = (int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits)))
    return sum(n // 10 + n % 10 for n in doubled) % 10


def _iban(value: str, random: Random) -> str:
    """Same country, with valid check digits."""
    account = _alike(value[4:], random)
    number = "".join(str(int(c, 36)) for c in f"{account}{value[:2]}00")
    return f"{value[:2]}{98 - int(number) % 97:02d}{account}"


def _name(ending: Callable[[str, str, Random], str]) -> Callable[[str, Random], str]:
    """Pronounceable words in the script of the original."""

    def make(value: str, random: Random) -> str:
        script = ("cyrillic" if re.search("[Ѐ-ӿ]", value) else
                  "greek" if re.search("[Ͱ-Ͽ]", value) else "latin")
        consonants, vowels = SCRIPTS[script]
        word = "".join(random.choice(consonants) + random.choice(vowels)
                       for _ in range(max(2, len(value) // 2)))
        return word[:-1] + ending(consonants, vowels, random)

    return make


GENERATORS: dict[str, Callable[[str, Random], str]] = {
    "email": _email, "secret": _secret, "iban": _iban, "card": _card,
    "phone": lambda value, random: random.choice("23456789") + _alike(value[1:], random),
    "ssn": lambda value, random: "9" + _alike(value[1:], random),  # 9xx is never issued
    "ip": _ip,
    # Women's given names end in the script's "a", men's in its "o", surnames in a consonant.
    "woman": _name(lambda consonants, vowels, random: vowels[0]),
    "man": _name(lambda consonants, vowels, random: {"а": "о", "α": "ο"}.get(vowels[0], "o")),
    "surname": _name(lambda consonants, vowels, random: random.choice(vowels) + random.choice(consonants)),
}
