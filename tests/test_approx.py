"""Approximate distinct report counts against exact counts computed directly."""

from pyspark.sql import functions as F

from blotter import jobs
from blotter.functions import occurrence_date
from blotter.plans import sketches


def test_estimates_lie_within_five_percent(spark, data_dir):
    src = f"{data_dir}/odd"
    raw = jobs.raw_reports(spark, src)
    exact = (raw.select(F.col("area_name").alias("division"),
                        F.year(occurrence_date("date_occ")).alias("year"), "dr_no")
             .where("division IS NOT NULL AND year IS NOT NULL")
             .groupBy("division", "year").agg(F.count_distinct("dr_no").alias("exact")))
    approx = jobs.approx_reports_by_division_year(spark, src)
    assert approx.columns == ["division", "year", "approx_reports"]
    joined = exact.join(approx, ["division", "year"], "full_outer").collect()
    assert joined and all(r.exact is not None and r.approx_reports is not None for r in joined)
    assert all(abs(r.approx_reports - r.exact) <= 0.05 * r.exact for r in joined)


def test_merged_sketches_lie_within_five_percent(spark, data_dir, tmp_path):
    src, target = f"{data_dir}/sf0.01", str(tmp_path)
    parts = [jobs.raw_reports(spark, src), jobs.late_reports(spark, src)]
    for name, part in zip("ab", parts, strict=True):
        sketches.store_sketches(part, target, name)
    sketches.store_sketches(parts[1], target, "b")  # a repeated load
    rows = parts[0].unionByName(parts[1]).select(F.col("area_name").alias("division"), "dr_no",
                                                 F.year(occurrence_date("date_occ")).alias("year"),
                                                 F.month(occurrence_date("date_occ")).alias("month"))
    rows = rows.where("division IS NOT NULL AND year IS NOT NULL")
    for keys, where in [(["division", "year"], None), (["year", "month"], "division LIKE 'C%'"), ([], "month <= 6")]:
        exact = (rows.where(where) if where else rows).groupBy(*keys).agg(F.count_distinct("dr_no")).collect()
        found = {tuple(r)[:-1]: r[-1] for r in sketches.distinct_reports(spark, target, keys, where).collect()}
        assert len(found) == len(exact) > 0
        assert all(abs(found[tuple(r)[:-1]] - r[-1]) <= 0.05 * r[-1] for r in exact)
