"""Full refresh into a catalog namespace."""

import tempfile

from blotter import jobs
from blotter import schemas as S
from blotter.operators.lookups import row_counts
from blotter.plans.warehouse import build_crime_warehouse


def test_refresh_replaces_only_the_eight_tables(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    ns = "refresh_test"
    target = tempfile.mkdtemp(prefix="run-")
    bands = jobs.age_bands(spark, src)
    # An earlier warehouse built from other input, and an unrelated table in the namespace.
    build_crime_warehouse(jobs.late_reports(spark, src), bands, target, namespace=ns)
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("unused")
    spark.sql(f"CREATE TABLE {ns}.other USING parquet LOCATION '{tempfile.mkdtemp(prefix='run-')}' "
              "AS SELECT * FROM unused")
    star = build_crime_warehouse(jobs.raw_reports(spark, src), bands, target, namespace=ns)
    expected = row_counts(star)
    for table in S.STAR_SCHEMAS:
        df = spark.table(f"{ns}.{table}")
        assert df.columns == S.STAR_SCHEMAS[table].fieldNames()
        assert df.count() == expected[table]
        assert sorted(df.collect()) == sorted(star[table].collect())
    assert spark.table(f"{ns}.other").count() == 1
