"""How likely a weapon is involved in a report, learned from past reports."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import weapon_flag_code
from blotter.operators.dedupe import first_of_repeated
from blotter.operators.keys import absent_rows
from blotter.operators.lookups import BROADCAST_MAX_ROWS
from blotter.session import new_run_dir

TRAITS = ["division", "premises", "offence", "hour"]
FIELDS = ["dr_no", "ingested_at", "area", "premis_cd", "crm_cd", "time_occ", "weapon_used_cd"]


def _traits() -> list[Column]:
    """Place, offence and time as texts; a missing value is a trait of its own."""
    values = [F.col("area"), F.col("premis_cd"), F.col("crm_cd"), F.floor(F.col("time_occ") / 100)]
    return [F.coalesce(v.cast("string"), F.lit("none")).alias(t)
            for t, v in zip(TRAITS, values, strict=True)]


def fit_weapon_model(reports: DataFrame) -> PipelineModel:
    """A logistic regression over the reports' traits.

    Reports are first counted per combination of traits, so the passes of the fit read combinations of
    codes, whose number does not follow that of the reports.
    """
    firsts = first_of_repeated(reports.select(*FIELDS), ["dr_no"], ["ingested_at"])
    counts = (firsts.select(*_traits(), weapon_flag_code("weapon_used_cd").alias("armed"))
              .groupBy(*TRAITS, "armed").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    # Half a report of each kind without known traits: a fit needs both kinds.
    prior = reports.sparkSession.createDataFrame(
        [(*["none"] * len(TRAITS), armed, 0.5) for armed in (0, 1)], counts.schema)
    return Pipeline(stages=[
        FeatureHasher(inputCols=TRAITS, outputCol="features", numFeatures=1 << 14),
        LogisticRegression(labelCol="armed", weightCol="weight", regParam=1e-4, maxIter=30),
    ]).fit(counts.unionByName(prior))


def predict_weapon_involvement(reports: DataFrame, arriving: DataFrame) -> DataFrame:
    """Every report of `arriving` that `reports` lacks: whether a weapon was recorded, and the chance
    that the model gave it. Only the first version of a report counts."""
    # A fitted model refers to its session, which can't be sent to tasks once a stream or an observed write
    # has run in it. A stored one doesn't.
    stored = new_run_dir(reports.sparkSession, "weapon-model")
    fit_weapon_model(reports).save(stored)
    model = PipelineModel.load(stored)
    firsts = first_of_repeated(arriving.select(*FIELDS), ["dr_no"], ["ingested_at"])
    new = absent_rows(firsts, reports.select("dr_no"), ["dr_no"],
                      small_incoming=arriving.count() <= BROADCAST_MAX_ROWS)
    scored = model.transform(new.select("dr_no", *_traits(),
                                        weapon_flag_code("weapon_used_cd").alias("armed")))
    return scored.select("dr_no", "armed",
                         vector_to_array("probability").getItem(1).alias("probability"))
