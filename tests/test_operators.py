"""Generic operators on small hand-built inputs, against brute-force expectations."""

import random

from pyspark.sql import functions as F

from blotter.operators import dedupe
from blotter.operators.dedupe import first_by_key, first_of_repeated
from blotter.operators.dominant import dominant_value, value_profile
from blotter.operators.keys import assign_surrogate_keys, key_with_unknown_member
from blotter.operators.lookups import band_lookup


def test_dominant_value_rules(spark):
    # Codes and descriptions made up for the test.
    rows = [(1, "A"), (1, "A"), (1, "B"),      # most frequent wins
            (2, "B"), (2, "A"),                # tie: smallest text
            (3, None), (3, None), (3, "A"),    # NULL competes and can win
            (4, None), (4, "Z"),               # NULL loses a tie
            (5, "a"), (5, "B"),                # binary order: 'B' < 'a'
            (None, "A"),                       # NULL code: no member
            (-1, "REAL")]
    df = spark.createDataFrame(rows, "code int, d string")
    got = {r.code: r.d for r in dominant_value(df, "code", "d").collect()}
    assert got == {1: "A", 2: "A", 3: None, 4: "Z", 5: "B", -1: "REAL"}


def test_value_profile_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 5), rng.choice(["x", "y", "Y", " y", None])) for _ in range(500)]
    prof = {r.code: r for r in value_profile(spark.createDataFrame(rows, "code int, d string"),
                                             "code", "d").collect()}
    for code in {c for c, _ in rows}:
        vals = [d for c, d in rows if c == code]
        counts = {v: vals.count(v) for v in set(vals)}
        best = min(counts, key=lambda v: (-counts[v], v is None, v or ""))
        p = prof[code]
        assert (p.rows, p.variants, p.dominant, p.dominant_rows) == \
            (len(vals), len(counts), best, counts[best])


def test_first_by_key_keeps_earliest_row(spark):
    rows = [(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 5, "z"), (2, 5, "z")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = sorted(tuple(r) for r in first_by_key(df, ["k"], ["t"]).collect())
    assert got == [(1, 1, "a"), (2, 5, "z")]


def test_first_of_repeated_equals_first_by_key(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(rng.choice([None, *range(60)]), rng.choice("ab"), rng.randint(0, 9), str(i)) for i in range(90)]
    df = spark.createDataFrame(rows, "k int, g string, t int, v string")
    want = sorted(map(str, first_by_key(df, ["k", "g"], ["t"]).collect()))
    assert sorted(map(str, first_of_repeated(df, ["k", "g"], ["t"]).collect())) == want
    monkeypatch.setattr(dedupe, "REPEATED_MAX", 1)
    assert sorted(map(str, first_of_repeated(df, ["k", "g"], ["t"]).collect())) == want


def test_unknown_member_added_after_data_unless_present(spark):
    members = spark.createDataFrame([(10, "ten"), (3, "three")], "code int, d string")
    out = key_with_unknown_member(members, "k", "code", {"code": -1, "d": "UNKNOWN"},
                                  [F.asc("code")])
    assert sorted(tuple(r) for r in out.collect()) == [(1, 3, "three"), (2, 10, "ten"),
                                                        (3, -1, "UNKNOWN")]
    with_real = spark.createDataFrame([(10, "ten"), (-1, "REAL")], "code int, d string")
    out = key_with_unknown_member(with_real, "k", "code", {"code": -1, "d": "UNKNOWN"},
                                  [F.asc("code")])
    assert sorted(tuple(r) for r in out.collect()) == [(1, -1, "REAL"), (2, 10, "ten")]


def test_surrogate_keys_continue_after_offset(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,)], "s string")
    out = assign_surrogate_keys(df, "k", [F.asc_nulls_last("s")], 40).collect()
    assert sorted((r.k, r.s) for r in out) == [(41, "a"), (42, "b"), (43, None)]


def test_band_lookup_equals_range_join(spark):
    bands = spark.createDataFrame([(1, 0, 17), (2, 18, 64), (3, 65, 200), (9, -1, -1)],
                                  "key int, lo int, hi int")
    got = {r.value: r.key for r in band_lookup(bands, "key", "lo", "hi", -1, 200).collect()}
    want = {v: k for k, lo, hi in [(1, 0, 17), (2, 18, 64), (3, 65, 200), (9, -1, -1)]
            for v in range(lo, hi + 1)}
    assert got == want


def test_distributed_keys_equal_single_task_keys(spark):
    rng = random.Random(5)
    rows = list({(rng.randint(1, 50), rng.choice(["a", "B", "c", None]), rng.randint(0, 10 ** 6))
                 for _ in range(3000)})
    df = spark.createDataFrame(rows, "x int, s string, y int").repartition(7)
    order = [F.asc_nulls_last("x"), F.asc_nulls_last("s"), F.asc("y")]
    one = assign_surrogate_keys(df, "k", order, 100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        many = assign_surrogate_keys(df, "k", order, 100, distributed=True)
        got = sorted(tuple(r) for r in many.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == sorted(tuple(r) for r in one.collect())
    assert [r[0] for r in got] == list(range(101, 101 + len(rows)))


def test_dimensions_are_the_same_either_way(spark, data_dir):
    from blotter import jobs
    from blotter.plans.dimensions import dimensions_from_profile, member_profile
    src = f"{data_dir}/odd"
    profile = member_profile(jobs.raw_reports(spark, src)).checkpoint()
    bands = jobs.age_bands(spark, src)
    a = dimensions_from_profile(profile, bands)
    b = dimensions_from_profile(profile, bands, distributed=True)
    for t in a:
        assert sorted(tuple(r) for r in a[t].collect()) == sorted(tuple(r) for r in b[t].collect())


def test_bands_must_not_overlap_or_leave_0_to_200(spark):
    import pytest
    from blotter.plans.dimensions import build_dim_age_group
    # Band tables made up for the test.
    overlapping = spark.createDataFrame([("a", 0, 20), ("b", 18, 200)],
                                        "age_group_label string, age_min int, age_max int")
    with pytest.raises(ValueError, match="overlap"):
        build_dim_age_group(overlapping)
    outside = spark.createDataFrame([("a", -5, 20)],
                                    "age_group_label string, age_min int, age_max int")
    with pytest.raises(ValueError, match="within 0..200"):
        build_dim_age_group(outside)
    gap = spark.createDataFrame([("young", 0, 17), ("old", 65, 200)],
                                "age_group_label string, age_min int, age_max int")
    keys = {r.age_group_label: r.age_group_key for r in build_dim_age_group(gap).collect()}
    assert keys == {"young": 1, "old": 2, "UNKNOWN / NOT PROVIDED": 3}
