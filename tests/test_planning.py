"""Seasons, level shifts, crew plans and estimated rates against plain computations or known truths. All
series, slots and rates are made up for the tests."""

import random
from fractions import Fraction
from itertools import combinations
from math import log

import numpy as np
import pandas as pd
import pytest

from blotter.operators import beta_binomial
from blotter.operators.intervals import interval_join


def all_cuts(values):
    """The cheapest cut of a short series, by trying all of them."""
    n, options = len(values), []
    jumps = sum((round(b * 10**6) - round(a * 10**6)) ** 2 for a, b in zip(values, values[1:], strict=False))
    penalty = Fraction(3 * jumps / (2 * (n - 1)) * log(n)) if n > 1 else 0
    for runs in range(n):
        for inner in combinations(range(1, n), runs):
            ends, cost, start = [*inner, n], runs * penalty, 0
            for end in ends:
                run = [Fraction(round(v * 10**6)) for v in values[start:end]]
                cost += sum((v - sum(run) / len(run)) ** 2 for v in run)
                start = end
            options.append((cost, runs, ends))
    return min(options)[2]


def test_quantiles():
    low, high = beta_binomial.interval(np.array([1.0, 0.5, 1.0]), np.array([1.0, 0.5, 3.0]))
    arcsine = np.sin(np.pi * 0.0125) ** 2
    assert low == pytest.approx([0.025, arcsine, 1 - 0.975 ** (1 / 3)], rel=1e-10)
    assert high == pytest.approx([0.975, 1 - arcsine, 1 - 0.025 ** (1 / 3)], rel=1e-10)


def test_interval_join_equals_a_nested_loop(spark):
    rng = random.Random(9)
    points = [(i, rng.choice([None, rng.randrange(-3000, 3000), 7, 2**40])) for i in range(300)]
    spans = []
    for i in range(120):
        low = rng.randrange(-3000, 3000)
        spans.append((i, low, rng.choice([low - 1, low, low + rng.randrange(50), low + 2 ** rng.randrange(45), None])))
    joined = interval_join(spark.createDataFrame(points, "p int, value bigint"),
                           spark.createDataFrame(spans, "s int, low bigint, high bigint"), "value", "low", "high")
    assert joined.columns == ["p", "value", "s", "low", "high"]
    assert sorted((r.p, r.s) for r in joined.collect()) == sorted(
        (p, s) for p, v in points for s, low, high in spans if None not in (v, high) and low <= v <= high)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
