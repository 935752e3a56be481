"""Similar sets against a comparison of all pairs, and missing codes on a few made-up descriptions."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from blotter import schemas as S
from blotter.operators.similar import similar_sets, words
from blotter.plans.recovery import recover_missing_codes


def test_similar_sets_equal_all_pairs(spark):
    rng = random.Random(8)
    rows = [(g, i, rng.sample("abcdefghijk", rng.randrange(8))) for g in range(3) for i in range(60)]
    frame = spark.createDataFrame(rows, "g int, i int, tokens array<string>")
    for least in (0.5, 0.6, 0.8, 1.0):
        found = similar_sets(frame, "g", "i", "tokens", least)
        want = {(g, i, j) for (g, i, x), (h, j, y) in combinations(rows, 2)
                if g == h and x and y and len({*x} & {*y}) * 10 >= round(least * 10) * len({*x} | {*y})}
        assert {tuple(r) for r in found.collect()} == want and found.count() == len(want) > 0
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_words(spark):
    row = spark.createDataFrame([("Theft - of THEFT, bike's", None)], "a string, b string")
    assert tuple(row.select(words(F.col("a")), words(F.col("b"))).first()) == (["theft", "of", "bike", "s"], [])


def test_codes_are_found_from_whole_words(spark):
    texts = ["theft -- note", " Theft of bike", "thefts", "THEFT OF BIKES", "shared text.", "  ", None, "other"]
    raw = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "dr_no long, crm_cd_desc string").select(*[
        F.col(f.name) if f.name in ("dr_no", "crm_cd_desc") else
        (F.current_timestamp() if f.name == "ingested_at" else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in S.RAW_SCHEMA.fields])

    def dim(table, rows):
        return spark.createDataFrame([(n, *r) for n, r in enumerate(rows)], S.STAR_SCHEMAS[table])

    star = {"dim_crime": dim("dim_crime", [(10, "Theft "), (11, "THEFT OF BIKE"), (12, "Shared text"), (13, "SHARED TEXT"),
                                           (14, None), (15, " "), (-1, "OTHER")]),
            "dim_premis": dim("dim_premis", []), "dim_weapon": dim("dim_weapon", [])}
    found = {r.dr_no: r.code for r in recover_missing_codes(raw, star).collect()}
    assert found == {0: 10, 1: 11, 2: None, 3: 10, 4: None, 7: None}
