"""Breeding status model: learns from the breeding truth table which species
breed in which unit, from features of the survey records alone, and scores
every species recorded in each unit.

Features are one aggregation of the survey per (unit, species); labels come
only from the breeding sheet. Training and scoring are Spark ML
(logistic regression on standardized features), distributed like any other
stage. Quality is measured by cross-validation by pair: each labelled pair is
scored by a model trained on the other folds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ornispark.functions import columns as C
from ornispark.operators.prep import dedupe_rows
from ornispark.operators.taxonomy import CURRENT_RELEASE, resolve_species
from ornispark.schema import POINT_KEY

FEATURES = ["log_records", "detection_rate", "year_share", "point_share", "mean_individuals", "inner_share",
            "spring_share", "winter_share", "interaction_share", "log_max_count", "first_five_share"]


@dataclass
class BreedingModel:
    scores: DataFrame
    held_out_auc: float
    held_out: DataFrame


def pair_features(survey: DataFrame, taxa: DataFrame, year: int = CURRENT_RELEASE) -> DataFrame:
    """One row per recorded (unit, species) with survey-derived features."""
    rows = dedupe_rows(survey).withColumn(
        "event_date", C.visit_date(F.col("date"), F.col("year"), F.col("season")))
    visit = F.struct("campaign", "season", *POINT_KEY, "event_date")
    unit = rows.groupBy("unit").agg(
        F.count_distinct(visit).alias("u_visits"), F.count_distinct("year").alias("u_years"),
        F.count_distinct(F.struct(*POINT_KEY)).alias("u_points"))
    resolved = resolve_species(rows, taxa, year=year)
    ind = C.individuals()
    pair = resolved.groupBy("unit", "species_code").agg(
        F.count("*").alias("records"),
        F.count_distinct(visit).alias("visits"),
        F.count_distinct("year").alias("years"),
        F.count_distinct(F.struct(*POINT_KEY)).alias("points"),
        F.avg(ind).alias("mean_individuals"),
        F.max(ind).alias("max_count"),
        (F.sum(C.count_under_250()) / F.greatest(F.sum(ind), F.lit(1))).alias("inner_share"),
        F.avg((F.col("season") == "Spring").cast("double")).alias("spring_share"),
        F.avg((F.col("season") == "Winter").cast("double")).alias("winter_share"),
        F.avg((F.col("interaction") == "yes").cast("double")).alias("interaction_share"),
        F.avg((F.col("protocol") == "A").cast("double")).alias("first_five_share"),
    )
    return pair.join(unit, "unit").select(
        "unit", "species_code",
        F.log1p("records").alias("log_records"),
        (F.col("visits") / F.col("u_visits")).alias("detection_rate"),
        (F.col("years") / F.col("u_years")).alias("year_share"),
        (F.col("points") / F.col("u_points")).alias("point_share"),
        "mean_individuals", "inner_share", "spring_share", "winter_share", "interaction_share",
        F.log1p(F.greatest(F.col("max_count"), F.lit(0))).alias("log_max_count"), "first_five_share",
    ).na.fill(0.0, FEATURES)


def breeding_labels(breeding: DataFrame, taxa: DataFrame, year: int = CURRENT_RELEASE) -> DataFrame:
    """Labels per (unit, species): 1 when any labelled row says 1, rows without 0/1 ignored."""
    rows = resolve_species(breeding.filter(F.col("is_breeding").isin(0, 1)), taxa, year=year)
    return rows.groupBy("unit", "species_code").agg(F.max("is_breeding").cast("double").alias("label"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])


def predict_breeding_status(survey: DataFrame, breeding: DataFrame, taxa: DataFrame, folds: int = 5,
                            year: int = CURRENT_RELEASE) -> BreedingModel:
    features = pair_features(survey, taxa, year).checkpoint()
    labelled = features.join(breeding_labels(breeding, taxa, year), ["unit", "species_code"]).withColumn(
        "fold", F.pmod(F.xxhash64("unit", "species_code"), F.lit(folds))).checkpoint()
    held_out = None
    for k in range(folds):
        model = _pipeline().fit(labelled.filter(F.col("fold") != k))
        part = model.transform(labelled.filter(F.col("fold") == k)).select(
            "unit", "species_code", "label", "rawPrediction",
            vector_to_array("probability")[1].alias("breeding_probability"))
        held_out = part if held_out is None else held_out.unionByName(part)
    held_out = held_out.checkpoint()
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(held_out)
    final = _pipeline().fit(labelled)
    scores = final.transform(features).select(
        "unit", "species_code", vector_to_array("probability")[1].alias("breeding_probability"))
    return BreedingModel(scores=scores, held_out_auc=auc, held_out=held_out.drop("rawPrediction"))
