"""The two-tier tree cascade: fitting, saving, loading and scoring.

* Primary: gradient-boosted trees (MLlib ``GBTClassifier``) on the ten
  primary features; its probability, after the hard rule floor, is the
  primary score.
* Secondary: a random forest (MLlib) and extremely randomized trees
  (:mod:`cardwatch.ml.extra_trees`) stacked on the primary score, blended
  0.55 / 0.45 and discounted for frequent buyers. Only rows whose primary score
  falls in the uncertain band use it; their secondary score replaces the
  primary.

Model inputs are ``m_<feature>`` columns (doubles, booleans as 1.0/0.0,
NULL as 0.0), so the same fitted pipelines score labelled cases,
transactions in batch and transactions arriving on a stream.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.ml.extra_trees import ExtraTreesModel, fit_extra_trees
from cardwatch.operators import scoring
from cardwatch.operators.assemble import PRIMARY_FEATURES, SECONDARY_FEATURES, STACKED_FEATURES, as_model_value

# 256 candidate thresholds per feature (MLlib's default is 32): coarse quantile
# bins miss the clean cuts between the classes that exact tree learners find.
GBT_PARAMS = {"maxIter": 50, "maxDepth": 4, "stepSize": 0.1, "seed": 42, "maxBins": 256}
FOREST_PARAMS = {"numTrees": 60, "maxDepth": 6, "seed": 42, "featureSubsetStrategy": "sqrt", "maxBins": 256}
EXTRA_TREES_PARAMS = {"n_trees": 60, "max_depth": 6, "seed": 42}

PRIMARY_INPUTS = [f"m_{c}" for c in PRIMARY_FEATURES]
SECONDARY_INPUTS = [f"m_{c}" for c in SECONDARY_FEATURES]
STACKED_INPUTS = [f"m_{c}" for c in STACKED_FEATURES]


def with_model_inputs(df: DataFrame) -> DataFrame:
    """Add ``m_<feature>`` for each primary feature present (missing ones are 0.0)."""
    return df.select("*", *[(as_model_value(c) if c in df.columns else F.lit(0.0)).alias(f"m_{c}")
                            for c in PRIMARY_FEATURES])


def _probability_of_fraud(col: str) -> Column:
    return vector_to_array(F.col(col))[1]


def fit_primary(train: DataFrame, label: str = "label") -> PipelineModel:
    """Gradient-boosted trees on the primary inputs: 50 trees, depth 4, step 0.1, seed 42."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=PRIMARY_INPUTS, outputCol="_primary_vec"),
        GBTClassifier(featuresCol="_primary_vec", labelCol=label, predictionCol="_primary_pred", **GBT_PARAMS)
        .setRawPredictionCol("_primary_rawpred").setProbabilityCol("_primary_prob"),
    ]).fit(train)


def primary_probability(model: PipelineModel, df: DataFrame, out: str = "primary_prob") -> DataFrame:
    """``out`` = primary model probability of fraud; the model's vector columns are dropped."""
    scored = model.transform(df)
    return scored.withColumn(out, _probability_of_fraud("_primary_prob")).drop(
        "_primary_vec", "_primary_rawpred", "_primary_prob", "_primary_pred")


def fit_forest(train: DataFrame, label: str = "label", inputs: list[str] = SECONDARY_INPUTS) -> PipelineModel:
    """Random forest on ``inputs``: 60 trees, depth 6, seed 42, sqrt features per split."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_sec_vec"),
        RandomForestClassifier(featuresCol="_sec_vec", labelCol=label, predictionCol="_rf_pred", **FOREST_PARAMS)
        .setRawPredictionCol("_rf_rawpred").setProbabilityCol("_rf_prob"),
    ]).fit(train)


def forest_probability(model: PipelineModel, df: DataFrame, out: str = "p_rf") -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn(out, _probability_of_fraud("_rf_prob")).drop(
        "_sec_vec", "_rf_rawpred", "_rf_prob", "_rf_pred")


def fit_extra(train: DataFrame, label: str = "label", groups: list[Column] | None = None,
              inputs: list[str] = SECONDARY_INPUTS) -> list[ExtraTreesModel]:
    """Extremely randomized trees on ``inputs``: 60 trees, depth 6, seed 42."""
    return fit_extra_trees(train, inputs, label, groups, **EXTRA_TREES_PARAMS)


def auc(df: DataFrame, score: str, label: str = "label") -> float | None:
    """Area under the ROC curve of ``score`` against the 0/1 ``label``; None without both classes."""
    counts = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return float(evaluator.evaluate(df.select(F.col(score).cast("double").alias(score),
                                              F.col(label).cast("double").alias(label))))


def floored_primary(df: DataFrame, prob: str = "primary_prob") -> DataFrame:
    """``primary_raw`` = primary probability after the large-and-far floor; ``m_primary_score`` its model input."""
    out = df.withColumn("primary_raw", scoring.rule_floor(prob, "amount", "distance_from_home_km"))
    return out.withColumn("m_primary_score", F.col("primary_raw"))


def blend(p_rf, p_et) -> Column:
    """0.55 * random forest + 0.45 * extra trees."""
    return F.lit(config.BLEND_RF) * p_rf + F.lit(config.BLEND_ET) * p_et


@dataclass
class CascadeModels:
    primary: PipelineModel
    forest: PipelineModel
    extra: ExtraTreesModel

    def save(self, spark: SparkSession, path: str) -> None:
        self.primary.write().save(os.path.join(path, "primary"))
        self.forest.write().save(os.path.join(path, "random_forest"))
        self.extra.save(spark, os.path.join(path, "extra_trees"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "CascadeModels":
        return CascadeModels(PipelineModel.load(os.path.join(path, "primary")),
                             PipelineModel.load(os.path.join(path, "random_forest")),
                             ExtraTreesModel.load(spark, os.path.join(path, "extra_trees")))

    def score(self, df: DataFrame) -> DataFrame:
        """Cascade columns for rows with event fields and derived features.

        Adds ``primary_raw``, ``escalated``, ``p_rf`` and ``p_et`` (NULL outside
        the band), ``secondary_raw`` (blend after the frequent-buyer discount,
        NULL outside the band), ``final_raw`` and ``decision``. Both secondary
        models are expressions under the band's condition, so only its rows
        are walked through their trees, in the pass that scores the primary.
        """
        m = with_model_inputs(df)
        m = floored_primary(primary_probability(self.primary, m))
        m = m.withColumn("escalated", scoring.in_band("primary_raw"))
        m = forest_probability(self.forest, m, "_p_rf")
        esc = F.col("escalated")
        m = m.withColumn("p_rf", F.when(esc, F.col("_p_rf"))).drop("_p_rf")
        m = m.withColumn("p_et", F.when(esc, self.extra.probability()))
        m = m.withColumn("secondary_raw", F.when(esc, scoring.frequent_buyer_discount(
            blend(F.col("p_rf"), F.col("p_et")), "txn_count_24h", "amount_to_avg_ratio")))
        m = m.withColumn("final_raw", scoring.cascade_final("primary_raw", "escalated", "secondary_raw"))
        m = m.withColumn("decision", scoring.decide("final_raw"))
        return m.drop(*[c for c in m.columns if c.startswith("m_")], "primary_prob")


@dataclass
class TrainingSummary:
    model_name: str
    n_train: int
    auc: float | None


def train_cascade(cases: DataFrame, primary_rows: Column) -> tuple[CascadeModels, list[TrainingSummary]]:
    """Fit the primary on ``primary_rows`` and the secondary on the other cases.

    ``cases`` holds the primary features and a 0/1 ``label``. Each model's
    AUC is measured on the split it was not fitted on.
    """
    m = with_model_inputs(cases).withColumn("_primary_rows", primary_rows)
    primary_train = m.filter(F.col("_primary_rows"))
    primary = fit_primary(primary_train)
    scored = floored_primary(primary_probability(primary, m))
    first, later = scored.filter(F.col("_primary_rows")), scored.filter(~F.col("_primary_rows"))
    forest = fit_forest(later)
    extra = fit_extra(later)[0]
    models = CascadeModels(primary, forest, extra)
    on_first = forest_probability(forest, first).withColumn("p_et", extra.probability())
    summary = [
        TrainingSummary("primary", primary_train.count(), auc(later, "primary_prob")),
        TrainingSummary("random_forest", later.count(), auc(on_first, "p_rf")),
        TrainingSummary("extra_trees", later.count(), auc(on_first, "p_et")),
    ]
    return models, summary
