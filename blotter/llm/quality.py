"""Text quality by compression: text resembles what helps to compress it.

Two zstandard dictionaries are built, one from good and one from bad labelled texts. A text that
shrinks more with the good dictionary is more like good text. The difference of the two compressed
sizes per byte is turned into a probability by logistic calibration on labelled texts that neither
dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Texts are compressed in blocks, so that a long text is still measured against the dictionaries
# and not against its own beginning.
BLOCK_BYTES = 512
LEVEL = 3


class QualityModel(NamedTuple):
    """Dictionaries of good and bad text, and the calibration of their size difference."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float


def fit(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", rows_per_class: int = 3000, most_bytes: int = 1 << 15,
        dictionary_bytes: int = 110_000) -> QualityModel:
    """Learn from a sample of labelled texts: of each class, the `rows_per_class` ids that a hash
    puts first, less texts of over `most_bytes` bytes.

    The sample is the only part that meets on one machine, and those two parameters bound it. Half
    of it builds the dictionaries, half calibrates. Labels other than 0 and 1 are ignored; with one
    class only, or none, all texts score nearly alike.
    """
    order = [F.xxhash64(F.lit("sample"), F.col(id_col)), F.col(id_col)]
    known = labels.where(F.col(id_col).isNotNull()).select(id_col, F.col(label_col).alias("_label"))
    chosen = None
    for label in (0, 1):
        first = known.where(F.col("_label") == label).orderBy(*order).limit(rows_per_class)
        chosen = first if chosen is None else chosen.unionByName(first)
    rows = (texts.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(chosen), id_col)
            .where(F.octet_length("_text") <= most_bytes)
            .orderBy(*order).select("_text", "_label").collect())
    sample = [(r["_text"].encode(), r["_label"]) for r in rows]
    learn, check = sample[::2], sample[1::2]
    good, bad = (_dictionary([t for t, y in learn if y == label], dictionary_bytes)
                 for label in (1, 0))
    measure = _measure(good, bad)
    x = np.array([measure(t) for t, _ in check])
    slope, intercept = _calibrate(x, np.array([y for _, y in check], float))
    return QualityModel(good, bad, slope, intercept)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is good. NULL counts as empty; an empty text gets the
    score of one that resembles neither kind."""

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        measure = _measure(model.good, model.bad)
        for batch in batches:
            x = np.array([measure(t.encode()) for t in batch], float)
            yield pd.Series(1 / (1 + np.exp(-(model.slope * x + model.intercept))))

    return score(F.coalesce(text, F.lit("")))


def _dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    blocks = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:size]


def _measure(good: bytes, bad: bytes):
    """Bytes that the good dictionary saves over the bad one, per byte of text."""
    by_good, by_bad = (zstandard.ZstdCompressor(
        level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d) if d else None,
        write_content_size=False, write_dict_id=False) for d in (good, bad))

    def measure(text: bytes) -> float:
        saved = sum(len(by_bad.compress(b)) - len(by_good.compress(b)) for b in _blocks(text))
        return saved / max(1, len(text))

    return measure


def _blocks(text: bytes) -> Iterable[bytes]:
    return (text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES))


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of y on x by Newton's method, lightly regularised so that separable or
    one-sided samples have a finite answer."""
    scale = float(np.abs(x).max(initial=0)) or 1.0
    rows = np.column_stack([x / scale, np.ones(len(x))])
    beta, ridge = np.zeros(2), np.diag([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ beta))
        step = np.linalg.solve(rows.T * (p * (1 - p)) @ rows + ridge,
                               rows.T @ (y - p) - ridge @ beta)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / scale), float(beta[1])
