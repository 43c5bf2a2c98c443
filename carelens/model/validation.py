"""Random forest evaluation: training metrics, cross-validation and out-of-time validation."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.defaults import SCORING_DATE, TRAINING_DATE
from carelens.model.forest import ForestSettings, RiskModel
from carelens.model.inputs import materialize_matrices
from carelens.model.training import BalancedExamples
from carelens.operators.metrics import compute_discrimination_metrics
from carelens.operators.ordered import with_row_index
from carelens.plans.labels import LABEL_COLUMN
from carelens.session import materialize, repartition_for_compute, run_concurrently
from carelens.sources.records import open_records

# Single-feature baseline that a useful model must at least match.
BASELINE_INPUT = "homeless_facility_visits_12mo"
FOLDS = 3
PARAM_GRID = tuple(
    ForestSettings(max_depth=depth, min_leaf=leaf)
    for depth in (5, 10)
    for leaf in (10, 50)
)
# A fit caches over 1 KB per row, so concurrency is reduced above this many rows across all fits.
ROWS_IN_FLIGHT = 2_000_000
# Target rows per partition of the materialized matrix, which every fold and setting rereads.
TASK_ROWS = 100_000


def compute_training_metrics(model: RiskModel, matrix: DataFrame) -> DataFrame:
    """Return one row of training metrics. The AUC is in-sample and therefore optimistic."""
    scored_df = model.score(matrix).withColumnRenamed(LABEL_COLUMN, "outcome")
    n_features = F.lit(len(model.scaling.names)).alias("n_features")
    return compute_discrimination_metrics(scored_df).select(
        "auc_score", "n_samples", n_features, "positive_rate"
    )


def evaluate_by_date(model: RiskModel, matrix: DataFrame) -> DataFrame:
    """Compute model AUC, precision and recall, plus the baseline AUC, for each ``as_of`` date."""
    scores_df = model.score(matrix).unpivot(
        ["as_of", F.col(LABEL_COLUMN).alias("outcome")],
        [F.col("risk_score").alias("model"), F.col(BASELINE_INPUT).alias("baseline")],
        "scorer",
        "risk_score",
    )

    def get_metric(scorer, metric):
        return F.max(F.when(F.col("scorer") == scorer, F.col(metric)))

    return (
        compute_discrimination_metrics(scores_df, ["as_of", "scorer"])
        .groupBy("as_of")
        .agg(
            *(
                get_metric("model", name).alias(name)
                for name in ("n_samples", "positives")
            ),
            get_metric("baseline", "auc_score").alias("baseline_auc"),
            *(
                get_metric("model", name).alias(name)
                for name in ("auc_score", "precision", "recall")
            ),
        )
    )


def with_folds(matrix: DataFrame, folds: int) -> DataFrame:
    """Assign patients to ``folds`` stratified folds, round-robin in a deterministic hash order."""
    indexed_df = with_row_index(
        matrix, [LABEL_COLUMN], [F.xxhash64("patient_id"), "patient_id"], "fold"
    )
    return indexed_df.withColumn("fold", F.col("fold") % folds)


def cross_validate(
    matrix: DataFrame,
    param_grid: Sequence[ForestSettings] = PARAM_GRID,
    folds: int = FOLDS,
) -> DataFrame:
    """Compute the AUC of the pooled out-of-fold scores for each depth and leaf size.

    Scaling, class weights and trees are fitted on the training folds only. Ties favour the simpler
    forest. Settings that differ only in depth share one fit per fold, pruned to each depth.
    """
    num_partitions = matrix.count() // TASK_ROWS
    matrix = materialize(
        repartition_for_compute(with_folds(matrix, folds), "patient_id", num_partitions)
    )

    def build_training_set(fold):
        # The fits run concurrently, so each needs only a few partitions.
        train_df = matrix.filter(F.col("fold") != fold).drop("fold")
        return BalancedExamples.of(train_df, min_task_rows=20_000)

    training_sets = run_concurrently(
        matrix.sparkSession, build_training_set, range(folds)
    )

    depths_by_settings = defaultdict(list)
    for settings in param_grid:
        depths_by_settings[replace(settings, max_depth=0)].append(settings.max_depth)

    def fit_and_score_fold(trial):
        base_settings, fold = trial
        model = RiskModel(
            replace(base_settings, max_depth=max(depths_by_settings[base_settings]))
        ).fit_examples(training_sets[fold])
        score_dfs = (
            model.score(matrix.filter(F.col("fold") == fold), depth).select(
                F.lit(depth).alias("max_depth"),
                F.lit(base_settings.min_leaf).alias("min_leaf"),
                "risk_score",
                F.col(LABEL_COLUMN).alias("outcome"),
            )
            for depth in depths_by_settings[base_settings]
        )
        return materialize(reduce(DataFrame.union, score_dfs))

    parallelism = min(max(ROWS_IN_FLIGHT // training_sets[0].size, 2), 6)
    trials = product(depths_by_settings, range(folds))
    trial_dfs = run_concurrently(
        matrix.sparkSession, fit_and_score_fold, trials, parallelism
    )
    metrics_df = compute_discrimination_metrics(
        reduce(DataFrame.union, trial_dfs), ["max_depth", "min_leaf"]
    )
    rank_window = Window.orderBy(F.desc("auc_score"), "max_depth", F.desc("min_leaf"))
    return metrics_df.select(
        "max_depth",
        "min_leaf",
        F.col("n_samples").alias("scored_rows"),
        F.col("auc_score").alias("cv_auc"),
        (F.row_number().over(rank_window) == 1).alias("is_best"),
    )


def forest_grid_search(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Tune the forest's depth and leaf size with three-fold cross-validation."""
    [matrix] = materialize_matrices(open_records(spark, folder), as_of)
    return cross_validate(matrix)


def out_of_time_validation(
    spark: SparkSession,
    folder: str,
    training_date: date = TRAINING_DATE,
    later_date: date = SCORING_DATE,
) -> DataFrame:
    """Return the model's metrics on a later period alongside its training metrics."""
    train_df, test_df = materialize_matrices(
        open_records(spark, folder), training_date, later_date
    )
    return evaluate_by_date(RiskModel().fit(train_df), train_df.union(test_df))
