"""Retry outcome model: learn from past rejects whether retrying a record succeeds, and score
the rejects whose outcome is not known yet.

Features are the failing step, the error class and their combination, the status code (500
when missing) and the retryable flag; record and reject ids are not used. Message words were
tried as hashed features and lowered held-out accuracy, so they are left out. A logistic
regression is trained with Spark ML on four fifths of the labelled rejects; its area under
the ROC curve on the held-out fifth is returned with the model and logged.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.sources.tables import read_table

# Share of the labelled rows held out for evaluation, and the split seed.
HOLDOUT = 0.2
SEED = 7
# L2 regularization of the logistic regression.
REG_PARAM = 0.1


@dataclass
class RetryModel:
    model: PipelineModel
    holdout_auc: float


def reject_features(rejects: DataFrame) -> DataFrame:
    """Model inputs per reject, as categorical text columns."""
    return rejects.select(
        "reject_id", "retry_ok",
        F.coalesce(F.nullif("step", F.lit("")), F.lit("none")).alias("f_step"),
        F.coalesce("code", F.lit(500)).cast("string").alias("f_code"),
        F.coalesce(F.nullif("klass", F.lit("")), F.lit("none")).alias("f_klass"),
        F.coalesce(F.col("retryable").cast("string"), F.lit("unknown")).alias("f_retryable"),
        F.concat_ws("/", F.coalesce("step", F.lit("")), F.coalesce("klass", F.lit(""))).alias("f_step_klass"),
    )


def _pipeline() -> Pipeline:
    cats = ["f_step", "f_code", "f_klass", "f_retryable", "f_step_klass"]
    idx = [StringIndexer(inputCol=c, outputCol=c + "_i", handleInvalid="keep") for c in cats]
    enc = OneHotEncoder(inputCols=[c + "_i" for c in cats], outputCols=[c + "_v" for c in cats],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[c + "_v" for c in cats], outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=REG_PARAM, maxIter=50)
    return Pipeline(stages=[*idx, enc, vec, lr])


def train_retry_model(spark: SparkSession, root: str) -> RetryModel:
    """Fit the model on four fifths of the labelled rejects; measure AUC on the rest."""
    f = reject_features(read_table(spark, root, "reject_log"))
    labelled = f.where(F.col("retry_ok").isNotNull()).withColumn("label", F.col("retry_ok").cast("double"))
    train, test = labelled.randomSplit([1 - HOLDOUT, HOLDOUT], seed=SEED)
    model = _pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(model.transform(test))
    return RetryModel(model, auc)


def retry_outcome_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a retry succeeds, for every reject whose outcome is unknown."""
    trained = train_retry_model(spark, root)
    logging.getLogger(__name__).info("retry model: held-out area under ROC %.3f", trained.holdout_auc)
    f = reject_features(read_table(spark, root, "reject_log")).where(F.col("retry_ok").isNull())
    scored = trained.model.transform(f)
    return scored.select("reject_id", vector_to_array("probability")[1].alias("p_ok"))
