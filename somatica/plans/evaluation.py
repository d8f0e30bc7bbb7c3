"""Evaluation jobs over stored out-of-fold class probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somatica.operators import evaluate as ev
from somatica.session import read_table


def stored_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``class_scores`` table with exact copies removed."""
    return read_table(spark, tables_dir, "class_scores").select(
        "sample_id", "fold", "actual", "class", "probability"
    ).dropDuplicates()


def class_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: actual, arg-max class and its probability."""
    return ev.class_predictions(stored_scores(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual x predicted counts and row shares, zero cells included."""
    return ev.confusion_matrix(stored_scores(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class one-vs-rest counts and rates with their mean."""
    return ev.classification_report(stored_scores(spark, tables_dir))


def mean_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class mean probability (chance level 0)."""
    return ev.mean_confidence(stored_scores(spark, tables_dir))


def prediction_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive/negative and true/false outcome rows per sample and class."""
    return ev.prediction_outcomes(stored_scores(spark, tables_dir))


def prediction_outcome_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of probability per class and outcome type."""
    return ev.prediction_outcome_quartiles(ev.prediction_outcomes(stored_scores(spark, tables_dir)))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest ROC points and AUC per class and fold."""
    return ev.roc_curve(stored_scores(spark, tables_dir))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall points and average precision per class and fold."""
    return ev.pr_curve(stored_scores(spark, tables_dir))


def mean_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ROC curve over folds with a deviation band per class."""
    return ev.mean_roc_curve(stored_scores(spark, tables_dir))
