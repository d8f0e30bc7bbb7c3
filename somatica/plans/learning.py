"""Tissue-of-origin learning jobs on donor mutation spectra.

Profiles are each donor's 96-class spectrum shares; the label is the
donor's primary site.  Profiles are written once per run and read back, so
every fit of a cross-validation or feature ranking reuses them.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somatica.operators import models as ml
from somatica.operators.annotate import all_contexts
from somatica.operators.cohort import assign_folds, holdout_split
from somatica.operators.evaluate import classification_report
from somatica.operators.profiles import donor_spectrum
from somatica.plans import inputs
from somatica.session import new_run_folder, store_table

log = logging.getLogger(__name__)

TOP_FEATURES = 50


class Profiles:
    """Wide donor profiles with safe column names ``f0..f95`` and labels."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, labelled_only: bool = True):
        ssm = inputs.icgc_store_rows(spark, tables_dir)
        spectrum = donor_spectrum(inputs.spectrum_rows(spark, tables_dir, ssm))
        self.names = all_contexts()
        self.columns = [f"f{i}" for i in range(len(self.names))]
        self.to_name = dict(zip(self.columns, self.names))
        wide = spectrum.groupBy("donor_id").pivot("context", self.names).agg(F.first("share"))
        wide = wide.select("donor_id", *[F.col(f"`{n}`").alias(c) for n, c in zip(self.names, self.columns)])
        labels = inputs.labelled_donors(spark, tables_dir)
        joined = wide.join(labels, "donor_id", "inner" if labelled_only else "left")
        path = f"{root}/profiles"
        joined.write.mode("errorifexists").parquet(path)
        self.wide = spark.read.parquet(path)
        self.spectrum = spectrum
        self.labels = sorted(r[0] for r in self.wide.select("label").filter(F.col("label").isNotNull()).distinct().collect())
        if len(self.labels) < 2:
            raise ValueError("the label needs at least two distinct values")

    def names_of(self, columns: list[str]) -> list[str]:
        return [self.to_name[c] for c in columns]


def _scores_out(scores: DataFrame, truth: DataFrame) -> DataFrame:
    s = ml.with_predictions(scores).join(truth.select("donor_id", F.col("label").alias("actual")), "donor_id")
    return s.select(F.col("donor_id").alias("sample_id"), "actual", "class", "probability", "predicted")


def _holdout(p: Profiles):
    split = holdout_split(p.wide, 0.25, seed=0)
    return split.filter(F.col("set") == "train").drop("set"), split.filter(F.col("set") == "test").drop("set")


def ranked_columns(p, splits: int = 10, trees: int = 50) -> DataFrame:
    """``(column, feature, score)`` of the permutation ranking."""
    rank = ml.permutation_importance(p.wide, p.columns, splits=splits, trees=trees)
    names = p.wide.sparkSession.createDataFrame(list(p.to_name.items()), "column string, feature string")
    return rank.join(names, "column")


def top_columns(ranking: DataFrame, k: int) -> list[str]:
    rows = ranking.orderBy(F.col("score").desc(), F.col("feature").desc()).limit(k).collect()
    return [r["column"] for r in rows]


def permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spectrum classes ranked by the accuracy lost when each is permuted."""
    p = Profiles(spark, tables_dir, new_run_folder(spark, "permutation"))
    return ranked_columns(p).select("feature", "score")


def keep_top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spectrum rows of the 50 best-ranked classes, for every donor."""
    p = Profiles(spark, tables_dir, new_run_folder(spark, "top_features"))
    kept = p.names_of(top_columns(ranked_columns(p), TOP_FEATURES))
    return p.spectrum.filter(F.col("context").isin(kept)).select(
        "donor_id", F.col("context").alias("feature"), F.col("share").alias("value")
    )


def _cv(p: Profiles, columns: list[str], k: int, fit_kwargs: dict, wide: DataFrame | None = None) -> DataFrame:
    wide = p.wide if wide is None else wide
    folds = assign_folds(wide.select("donor_id", "label"), k)
    return ml.cross_validate(wide, columns, folds, fit_kwargs)


def _report(root: str, spark: SparkSession, name: str, summary: dict) -> None:
    log.info("%s: %s", name, summary)
    spark.createDataFrame([(name, json.dumps(summary))], "metakey string, metavalue string").write.mode("append").parquet(
        f"{root}/metadata"
    )


def cross_validated(p, columns: list[str], k: int, fit_kwargs: dict, root: str) -> DataFrame:
    """Stored out-of-fold scores of the labelled donors of ``p``; their accuracy goes to the run's metadata."""
    scores = store_table(_cv(p, columns, k, fit_kwargs), "cross_validated_scores")
    labels = p.wide.select("label").distinct().count()
    _report(root, p.wide.sparkSession, "cross_validation", ml.fold_accuracy_summary(scores, labels))
    return scores


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold probabilities of a 40-tree forest under 10-fold CV.

    The mean fold accuracy, twice its sample deviation and the chance level
    are logged and stored in the run's metadata."""
    root = new_run_folder(spark, "cross_validate")
    p = Profiles(spark, tables_dir, root)
    cv = store_table(_cv(p, p.columns, 10, {"trees": 40}), "cross_validate_scores")
    _report(root, spark, "cross_validation", ml.fold_accuracy_summary(cv, len(p.labels)))
    return cv.select(F.col("donor_id").alias("sample_id"), "fold", "actual", "class", "probability", "predicted")


def tissue_of_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile, label, keep the 50 best-ranked classes, cross-validate a
    40-tree forest; one out-of-fold row per donor and class."""
    root = new_run_folder(spark, "tissue_of_origin")
    p = Profiles(spark, tables_dir, root)
    keep = top_columns(ranked_columns(p), TOP_FEATURES)
    cv = _cv(p, keep, 10, {"trees": 40})
    path = f"{root}/scores"
    cv.write.mode("errorifexists").parquet(path)
    cv = spark.read.parquet(path)
    _report(root, spark, "cross_validation", ml.fold_accuracy_summary(cv, len(p.labels)))
    return cv.select(F.col("donor_id").alias("sample_id"), "fold", "actual", "predicted", "class", "probability")


def tissue_of_origin_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class classification report of the tissue-of-origin run."""
    return classification_report(tissue_of_origin(spark, tables_dir))


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40-tree forest on the training donors, probabilities for test donors."""
    p = Profiles(spark, tables_dir, new_run_folder(spark, "forest"))
    train, test = _holdout(p)
    model = ml.fit_model(train, p.columns, learner="forest", trees=40)
    return _scores_out(model.scores(test), test)


def train_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM (C=1, balanced weights) with calibrated probabilities."""
    p = Profiles(spark, tables_dir, new_run_folder(spark, "svm"))
    train, test = _holdout(p)
    model = ml.fit_model(train, p.columns, learner="svm", C=1.0, kernel="linear")
    return _scores_out(model.scores(test), test)


def one_vs_rest_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One binary 40-tree forest per class, probabilities rescaled to 1."""
    p = Profiles(spark, tables_dir, new_run_folder(spark, "ovr_forest"))
    train, test = _holdout(p)
    model = ml.fit_model(train, p.columns, learner="forest", trees=40, ovr=True)
    return _scores_out(model.scores(test), test)


SVM_GRID = [("linear", 1.0), ("linear", 10.0), ("rbf", 1.0), ("rbf", 10.0)]


def grid_search(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Cross-validated accuracy of the SVM over kernel x C, ranked.

    Every point is fitted as ``train_svm`` fits its model, calibration
    included.  ``models.forest_grid()`` is the forest preset for the same
    search."""
    p = Profiles(spark, tables_dir, new_run_folder(spark, "grid_search"))
    folds = assign_folds(p.wide.select("donor_id", "label"), k)
    grid = [{"kernel": kernel, "C": c} for kernel, c in SVM_GRID]
    scores = ml.grid_search(p.wide, p.columns, folds, grid, {"learner": "svm"})
    ranked = sorted(scores, key=lambda s: (-s[1], s[0]))
    out = [(SVM_GRID[i][0], SVM_GRID[i][1], acc, rank + 1) for rank, (i, acc) in enumerate(ranked)]
    return spark.createDataFrame(out, "kernel string, C double, mean_accuracy double, rank int")


def shuffled_label_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-fold CV accuracy after a seeded permutation of the labels."""
    from somatica.operators.ordered import number_rows

    p = Profiles(spark, tables_dir, new_run_folder(spark, "shuffled"))
    by_id = number_rows(p.wide, [F.col("donor_id")], "_r")
    key = F.md5(F.concat_ws(":", F.lit("shuffle"), "donor_id"))
    by_hash = number_rows(p.wide.select("donor_id", "label"), [key, F.col("donor_id")], "_r").select(
        "_r", F.col("label").alias("_new")
    )
    shuffled = by_id.join(by_hash, "_r").drop("label", "_r").withColumnRenamed("_new", "label")
    cv = _cv(p, p.columns, 5, {"trees": 40}, wide=shuffled)
    s = ml.fold_accuracy_summary(cv, len(p.labels))
    return spark.createDataFrame([(s["mean_accuracy"], s["accuracy_2sd"], s["chance"])], "mean_accuracy double, accuracy_2sd double, chance double")


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class impurity importances of forests fitted on all donors."""
    p = Profiles(spark, tables_dir, new_run_folder(spark, "importances"))
    model = ml.fit_model(p.wide, p.columns, learner="forest", trees=40, ovr=len(p.labels) > 2)
    rows = [(c, p.to_name[col], v) for c, col, v in ml.feature_importances(model)]
    return spark.createDataFrame(rows, "class string, feature string, value double")


def score_new_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on donors whose MD5 starts 0-c, save the model, reload it and
    score the other donors (missing columns take the fitted fill value)."""
    root = new_run_folder(spark, "score_new")
    p = Profiles(spark, tables_dir, root)
    first = F.substring(F.md5(F.col("donor_id")), 1, 1)
    train = p.wide.filter(first.isin(list("0123456789abc")))
    new = p.wide.filter(~first.isin(list("0123456789abc")))
    model = ml.fit_model(train, p.columns, learner="forest", trees=40)
    model.save(f"{root}/model")
    loaded = ml.FittedModel.load(spark, f"{root}/model")
    s = ml.with_predictions(loaded.scores(new))
    return s.select(F.col("donor_id").alias("sample_id"), "class", "probability", "predicted")
