"""Near-duplicate texts by SimHash, with bit-sliced comparison of fingerprints.

Fingerprints that could be close are brought together by the bits they share. Within such a block
the bits are stored in planes, one bit of 64 fingerprints per machine word, and the distances of all
of them to a fingerprint are counted at once by carry-save adders; a block is abandoned as soon as
every distance has passed the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import free_name
from blotter.llm.components import connected_components
from blotter.llm.storage import store

BITS = 64
HASH_SEED = 42
# A block of fingerprints that share their key bits is compared in pages of about this many.
PAGE_ROWS = 2048
# Smaller blocks are compared in batches of up to this many rows.
TOGETHER_ROWS = 512
LANES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id and fingerprint (long).

    A-Z are lower-cased, words are separated by ASCII white space, and every run of `shingle_words`
    words is hashed with XXH64, repeats included; a shorter text is one shingle. A bit is 1 if more
    than half of the hashes set it. Texts without words, NULL included, get fingerprint 0.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias("_text"))
    schema = rows.select(id_col, F.lit(0).cast("long").alias("fingerprint")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=[id_col, "fingerprint"])

    return rows.mapInArrow(run, schema)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, fingerprint and component_id, the smallest id that links
    reach from it (itself included). Fingerprints link at `radius` or fewer differing bits.

    NULL ids are passed over when a component's smallest id is chosen.
    """
    prints = store(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(link_fingerprints(groups.select("fingerprint"), radius))
    rooted = (groups.join(roots, groups["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the rows that another row of smaller id represents. Rows that repeat the
    smallest id of a component all stay, as do rows with a NULL id. NULL and empty texts resemble each
    other; long texts count as a whole. Extra columns pass unchanged; an empty table stays empty."""
    name = free_name(docs, "dropped")
    labels = near_duplicates(docs.where(F.col(f"`{id_col}`").isNotNull()), shingle_words, radius,
                             id_col, text_col)
    dropped = labels.where(F.col("component_id") != F.col(id_col)).select(
        F.col(id_col).alias(name)).distinct()
    return docs.join(dropped, F.col(f"`{id_col}`") == F.col(name), "left_anti")


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all `distinct` fingerprints within `radius` bits of each other.

    The bits are cut into radius + 2 bands. Two fingerprints that differ in `radius` bits or fewer
    agree in two bands at least, so they meet under the key of those two. Every pair that meets is
    compared, but of the links found among rows compared together only a spanning forest is
    returned: it connects the same fingerprints without listing all pairs of a large group.
    """
    bands = np.array_split(np.arange(BITS), radius + 2)
    masks = [sum(1 << int(b) for band in pair for b in band) for pair in combinations(bands, 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                     for i, m in enumerate(signed)])
    keyed = distinct.select("fingerprint", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    pages = F.ceil(F.col("rows") / PAGE_ROWS).cast("int")
    page = F.pmod(F.xxhash64("fingerprint", F.lit("page")), F.col("pages")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("pages") - 1))
    blocks = (keyed.join(shared, "key").withColumn("pages", pages).withColumn("page", page)
              .select("*", other.alias("other"))
              .select("fingerprint", F.xxhash64("key", F.least("page", "other"),
                                                F.greatest("page", "other")).alias("block")))
    return (blocks.repartition("block").sortWithinPartitions("block")
            .mapInArrow(partial(_compare, radius=radius), "a long, b long").distinct())


def _fingerprint(text: str | None, shingle_words: int) -> int:
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    size = min(shingle_words, len(gaps) + 1)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][size - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, ends, strict=False)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part:part + 4096].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _compare(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within the blocks of rows sorted by block; small blocks are compared together."""
    prints, blocks = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            prints = np.concatenate([prints, batch.column(0).to_numpy().view(np.uint64)])
            blocks = np.concatenate([blocks, batch.column(1).to_numpy()])
        # The last block may go on in the next batch.
        ends = np.flatnonzero(np.append(blocks[1:] != blocks[:-1], batch is None)[:len(blocks)]) + 1
        start = 0
        while len(ends):
            stop = ends[max(0, np.searchsorted(ends, start + TOGETHER_ROWS, "right") - 1)]
            yield _links(prints[start:stop], blocks[start:stop], radius)
            start, ends = stop, ends[ends > stop]
        prints, blocks = prints[start:], blocks[start:]


def _links(prints: np.ndarray, blocks: np.ndarray, radius: int) -> pa.RecordBatch:
    """A link from each fingerprint to the first one of its group, groups being what pairs of the
    same block within `radius` bits connect."""
    n = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes, own = _lanes(bits.T), -bits.astype(np.int64).T.view(np.uint64)
    at = np.arange(n)
    # Lanes that need no comparison count as passed: other blocks, the row itself, earlier rows.
    passed = ~_lanes((blocks[:, None] == blocks) & (at[:, None] < at))
    # Counters start so that the distance radius + 1 overflows them.
    width = (radius + 1).bit_length()
    initial = (1 << width) - 1 - radius
    counters = [np.full_like(passed, LANES if initial >> k & 1 else 0) for k in range(width)]
    for k in range(0, BITS, 2):
        if k % 8 == 0:
            open_rows = (passed != LANES).any(axis=1)
            if not open_rows.all():
                at, passed, own = at[open_rows], passed[open_rows], own[:, open_rows]
                counters = [c[open_rows] for c in counters]
            if not len(at):
                break
        one, two = planes[k] ^ own[k][:, None], planes[k + 1] ^ own[k + 1][:, None]
        either = one ^ two
        carry = (one & two) | (either & counters[0])
        counters[0] ^= either
        for counter in counters[1:]:
            over = counter & carry
            counter ^= carry
            carry = over
        passed |= carry
    near = np.unpackbits((~passed).view(np.uint8), axis=1, bitorder="little")
    left, right = np.nonzero(near)
    left, group = at[left], np.arange(n)
    while True:
        least = np.minimum(group[left], group[right])
        if (group[left] == least).all() and (group[right] == least).all():
            break
        np.minimum.at(group, left, least)
        np.minimum.at(group, right, least)
    linked = np.flatnonzero(group != np.arange(n))
    return pa.RecordBatch.from_arrays([pa.array(prints[linked].view(np.int64)),
                                       pa.array(prints[group[linked]].view(np.int64))], ["a", "b"])


def _lanes(rows: np.ndarray) -> np.ndarray:
    """Each row's bits packed into 64-bit words, padded with zeros."""
    packed = np.packbits(rows, axis=1, bitorder="little")
    padded = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))
    return np.ascontiguousarray(padded).view(np.uint64)
