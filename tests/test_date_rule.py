"""Date parsing against a plain-Python statement of the rule, on random odd strings."""

import datetime as dt
import random
import re

from blotter.functions import occurrence_date

SHAPE = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")


def python_rule(value):
    if value is None:
        return None
    text = value.split(" ", 1)[0]
    if not SHAPE.fullmatch(text):
        return None
    m, d, y = (int(p) for p in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def random_values(n, seed=11):
    """Date-like strings made up for the test: padded and unpadded parts, bad days, odd years,
    extra text after a space, leading spaces, other separators."""
    rng = random.Random(seed)
    out = [None, "", " ", "N/A", "2021-03-04"]
    for _ in range(n):
        m = rng.choice([rng.randint(0, 13), rng.randint(1, 12)])
        d = rng.choice([rng.randint(0, 32), rng.randint(1, 28)])
        y = rng.choice([2020, 2024, 2023, 1900, 2000, 999, 20201, 21])
        ms = str(m).zfill(rng.choice([1, 2, 3]))
        ds = str(d).zfill(rng.choice([1, 2]))
        sep = rng.choice(["/", "/", "/", "-", "."])
        tail = rng.choice(["", " 12:00:00 AM", " 00:00", "  x", "x"])
        lead = rng.choice(["", "", " "])
        out.append(f"{lead}{ms}{sep}{ds}{sep}{y}{tail}")
    return out


def test_date_parsing_matches_python_rule(spark):
    values = random_values(3000)
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = {r.s: r.d for r in df.select("s", occurrence_date("s").alias("d")).collect()}
    assert {v: python_rule(v) for v in values} == got
