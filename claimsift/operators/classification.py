"""Evaluation metrics for binary classification.

Inputs must have a non-null ``score`` and a ``label`` of 0 or 1, where 1 is fraud.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, try_divide, zeroifnull

from claimsift.functions.aggregates import explode_records, divide_or_zero
from claimsift.functions.risk import FRAUD_THRESHOLD, REVIEW_THRESHOLD, Threshold
from claimsift.operators.cumulative import with_running_totals

THRESHOLDS = (FRAUD_THRESHOLD, REVIEW_THRESHOLD)

# Maps each outcome to its (actual, predicted) labels.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def count_outcomes(
    scored_df: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """Count the four ``OUTCOMES`` in a single pass, returning one row per ``threshold``."""

    def build_count_exprs(threshold: Threshold) -> dict[str, Column]:
        prediction = threshold.passed_by(col("score")).cast("int")
        return {
            outcome: count_if((col("label") == actual) & (prediction == predicted))
            for outcome, (actual, predicted) in OUTCOMES.items()
        }

    return scored_df.select(
        explode_records(
            {"threshold": t.value, **build_count_exprs(t)} for t in thresholds
        )
    )


def confusion_matrix(outcomes_df: DataFrame) -> DataFrame:
    """Unpivot ``count_outcomes`` output to one row per threshold, actual and predicted label."""
    cells = (
        {"actual": actual, "predicted": predicted, "claim_count": col(outcome)}
        for outcome, (actual, predicted) in OUTCOMES.items()
    )
    return outcomes_df.select("threshold", explode_records(cells))


def classification_report(outcomes_df: DataFrame) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 from ``count_outcomes`` output."""
    tp, fp, fn, tn = map(col, OUTCOMES)
    non_fraud_count, fraud_count = tn + fp, tp + fn
    total = non_fraud_count + fraud_count
    non_fraud = _class_metrics(tn, fn, fp)
    fraud = _class_metrics(tp, fp, fn)
    macro_avg = {name: (non_fraud[name] + fraud[name]) / 2 for name in fraud}
    weighted_avg = {
        name: divide_or_zero(
            non_fraud[name] * non_fraud_count + fraud[name] * fraud_count, total
        )
        for name in fraud
    }
    report_rows = [
        {"class_name": "non_fraud", **non_fraud, "support": non_fraud_count},
        {"class_name": "fraud", **fraud, "support": fraud_count},
        {"class_name": "macro_avg", **macro_avg, "support": total},
        {"class_name": "weighted_avg", **weighted_avg, "support": total},
    ]
    accuracy = divide_or_zero(tp + tn, total)
    return outcomes_df.select(
        "threshold", explode_records(report_rows), accuracy.alias("accuracy")
    )


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": divide_or_zero(tp, tp + fp),
        "recall_score": divide_or_zero(tp, tp + fn),
        "f1_score": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def compute_cumulative_score_counts(
    scored_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count ``fraud`` and ``other`` rows per group and score, accumulating by descending score."""
    counts_df = scored_df.groupBy(*keys, "score").agg(
        count_if(col("label") == 1).alias("fraud"),
        count_if(col("label") == 0).alias("other"),
    )
    return with_running_totals(
        counts_df, keys, "score", ["fraud", "other"], descending=True
    )


def area_under_curve() -> Column:
    """Build an exact ROC AUC aggregate over ``compute_cumulative_score_counts`` output.

    AUC is the fraction of (fraud, non-fraud) pairs in which the fraud row scores higher, with ties
    counting as half. It is null if either class is missing. Pair counts use doubles because they
    can overflow a 64-bit integer.
    """
    concordant_pairs = F.sum(col("other") * (col("fraud_so_far") - col("fraud") / 2))
    return try_divide(concordant_pairs, F.sum("fraud").cast("double") * F.sum("other"))


def roc_auc(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute class counts and the exact area under the ROC curve, overall or per group."""
    grouped = compute_cumulative_score_counts(scored_df, keys).groupBy(*keys)
    return grouped.agg(
        zeroifnull(F.sum("fraud")).alias("fraud_rows"),
        zeroifnull(F.sum("other")).alias("other_rows"),
        area_under_curve().alias("roc_auc"),
    )


def threshold_sweep(scored_df: DataFrame) -> DataFrame:
    """Compute the ROC and precision-recall curves at every distinct score and flag the best F1."""
    tp = col("fraud_so_far")
    fp = col("other_so_far")
    metrics = _class_metrics(tp, fp, col("fraud_total") - tp)
    curve_df = compute_cumulative_score_counts(scored_df).select(
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        metrics["precision_score"].alias("precision_score"),
        metrics["recall_score"].alias("recall_score"),
        divide_or_zero(fp, col("other_total")).alias("false_positive_rate"),
        metrics["f1_score"].alias("f1_score"),
    )
    best_threshold = curve_df.select(
        F.max(struct("f1_score", "threshold"))["threshold"]
    ).scalar()
    return curve_df.withColumn("is_best", col("threshold") == best_threshold)
