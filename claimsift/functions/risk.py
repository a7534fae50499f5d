"""Risk rules and the thresholds that map a score to a fraud flag, risk level and review queue."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Each rule's contribution to the rule-based score.
RULE_WEIGHTS = {"high_amount": 0.3, "infant_high_amount": 0.4, "late_submission": 0.2}

# Rule thresholds. Amounts are in dollars, age in years and submission delay in days.
HIGH_AMOUNT = 5_000
INFANT_HIGH_AMOUNT = 10_000
INFANT_AGE = 2
LATE_SUBMISSION_DAYS = 60

# Minimum score for each risk level above LOW.
RISK_LEVELS = {"CRITICAL": 0.8, "HIGH": 0.5, "MEDIUM": 0.3}


@dataclass(frozen=True)
class Threshold:
    """An inclusive or exclusive score threshold for flagging claims."""

    value: float
    inclusive: bool

    def passed_by(self, score: Column) -> Column:
        """Return whether ``score`` exceeds the threshold, or equals it if inclusive."""
        return score >= self.value if self.inclusive else score > self.value


FRAUD_THRESHOLD = Threshold(0.5, inclusive=False)
REVIEW_THRESHOLD = Threshold(0.3, inclusive=True)
URGENT_THRESHOLD = Threshold(0.7, inclusive=False)


def evaluate_risk_rules() -> dict[str, Column]:
    """Evaluate each rule on a claim's amount, age and delay. Null inputs evaluate to false."""
    amount = col("claim_amount")
    conditions = {
        "high_amount": amount > HIGH_AMOUNT,
        "infant_high_amount": (col("patient_age") < INFANT_AGE)
        & (amount > INFANT_HIGH_AMOUNT),
        "late_submission": col("days_to_submission") > LATE_SUBMISSION_DAYS,
    }
    return {rule: condition.eqNullSafe(True) for rule, condition in conditions.items()}


def rule_score() -> Column:
    """Sum the weights of the rules that fire."""
    return sum(
        fired.cast("double") * RULE_WEIGHTS[rule]
        for rule, fired in evaluate_risk_rules().items()
    )


def risk_level(score: Column) -> Column:
    """Map a score to CRITICAL, HIGH, MEDIUM or LOW, or to UNSCORED if it is null."""
    level = when(score.isNull(), "UNSCORED")
    for name, min_score in RISK_LEVELS.items():
        level = level.when(score >= min_score, name)
    return level.otherwise("LOW")


def review_queue(score: Column) -> Column:
    """Map a score to a review queue: immediate, within_24h, auto_approve or unscored."""
    return (
        when(score.isNull(), "unscored")
        .when(URGENT_THRESHOLD.passed_by(score), "immediate")
        .when(REVIEW_THRESHOLD.passed_by(score), "within_24h")
        .otherwise("auto_approve")
    )
