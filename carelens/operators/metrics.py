"""Exact evaluation metrics for risk scores.

Classification metrics take a DataFrame with a ``risk_score`` and an ``outcome`` of 0 or 1. Scores
are never binned: rows are counted per distinct score, and ``with_running_aggregates`` accumulates
those counts in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.operators.ordered import with_row_index, with_running_aggregates, total

DECISION_THRESHOLD = 0.5


def count_labels_by_score(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the ``positives`` and ``negatives`` per group and distinct score."""
    return df.groupBy(*group_cols, "risk_score").agg(
        F.count_if(F.col("outcome") == 1).alias("positives"),
        F.count_if(F.col("outcome") == 0).alias("negatives"),
    )


def compute_discrimination_metrics(
    df: DataFrame, group_cols: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute ROC AUC, precision, recall and false positive rate per group.

    Scores strictly above ``threshold`` are predicted positive. The AUC is the fraction of correctly
    ranked positive-negative pairs, with ties counting half. Ratios with a zero denominator are null.
    """
    cumulative_df = with_running_aggregates(
        count_labels_by_score(df, group_cols),
        group_cols,
        ["risk_score"],
        {"below": total("negatives")},
    )
    flagged = (F.col("risk_score") > threshold).cast("long")
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    tp = F.sum(flagged * F.col("positives"))
    fp = F.sum(flagged * F.col("negatives"))
    concordant_pairs = F.sum(
        F.col("positives") * (F.col("below") + F.col("negatives") / 2)
    )
    return cumulative_df.groupBy(*group_cols).agg(
        (positives + negatives).alias("n_samples"),
        positives.alias("positives"),
        F.try_divide(positives, positives + negatives).alias("positive_rate"),
        F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "auc_score"
        ),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, positives).alias("recall"),
        F.try_divide(fp, negatives).alias("false_positive_rate"),
    )


def compute_confusion_metrics(df: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute confusion counts, precision, recall and F1, flagging scores above each threshold."""
    is_positive = F.col("outcome") == 1

    def build_confusion_counts(threshold):
        flagged = F.col("risk_score") > threshold
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.count_if(flagged & is_positive).alias("tp"),
            F.count_if(flagged & ~is_positive).alias("fp"),
            F.count_if(~flagged & is_positive).alias("fn"),
            F.count_if(~flagged & ~is_positive).alias("tn"),
        )

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (
        df.agg(F.array(*map(build_confusion_counts, thresholds)).alias("counts"))
        .select(F.inline("counts"))
        .withColumns(
            {
                "precision": F.try_divide(tp, tp + fp),
                "recall": F.try_divide(tp, tp + fn),
                "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
            }
        )
    )


def compute_threshold_curve(df: DataFrame) -> DataFrame:
    """Compute precision, recall and false positive rate with each score as an inclusive threshold."""
    cumulative_df = with_running_aggregates(
        count_labels_by_score(df, []),
        [],
        [F.desc("risk_score")],
        {"positives_above": total("positives"), "negatives_above": total("negatives")},
    )
    tp = F.col("positives_above") + F.col("positives")
    fp = F.col("negatives_above") + F.col("negatives")
    return cumulative_df.select(
        F.col("risk_score").alias("threshold"),
        (tp + fp).alias("flagged"),
        tp.alias("tp"),
        (tp / (tp + fp)).alias("precision"),
        F.try_divide(tp, cumulative_df.agg(F.sum("positives")).scalar()).alias(
            "recall"
        ),
        F.try_divide(fp, cumulative_df.agg(F.sum("negatives")).scalar()).alias(
            "false_positive_rate"
        ),
    )


def compute_calibration_deciles(df: DataFrame, tie_break: str) -> DataFrame:
    """Compute predicted and observed risk per score decile, highest scores first."""
    score = F.col("risk_score")
    outcome = F.col("outcome")
    ranked_df = with_row_index(
        df.select(tie_break, score, outcome), [], [score.desc(), tie_break]
    )
    deciles_df = (
        ranked_df.withColumn("size", ranked_df.agg(F.count("*")).scalar())
        .groupBy(F.expr("cast(10 * position div size + 1 AS int)").alias("decile"))
        .agg(
            F.count("*").alias("patients"),
            F.sum(outcome).alias("positives"),
            F.min(score).alias("min_score"),
            F.avg(score).alias("mean_score"),
            F.avg(outcome).alias("outcome_rate"),
            F.avg((score - outcome) ** 2).alias("brier_score"),
        )
    )
    # Unpartitioned windows are safe here because there are only ten rows.
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_recall = F.try_divide(
        F.sum("positives").over(running_window), F.sum("positives").over(full_window)
    )
    return deciles_df.withColumn("cumulative_recall", cumulative_recall)


def compute_survival_curve(df: DataFrame, group_col: str) -> DataFrame:
    """Compute the Kaplan-Meier estimate per group from integer ``days`` and a boolean ``event``.

    Rows are aggregated first, so the windows run over only one row per group and day.
    """
    counts_df = df.groupBy(group_col, "days").agg(
        F.count_if("event").alias("events"),
        F.count_if(~F.col("event")).alias("censored"),
    )
    window = Window.partitionBy(group_col)
    at_risk = F.sum(F.col("events") + F.col("censored")).over(
        window.orderBy(F.desc("days"))
    )
    survival = F.product(1 - F.col("events") / F.col("at_risk")).over(
        window.orderBy("days")
    )
    at_risk_df = counts_df.select(
        group_col, "days", at_risk.alias("at_risk"), "events", "censored"
    )
    return at_risk_df.withColumn("survival", survival)
