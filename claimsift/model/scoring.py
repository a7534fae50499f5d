"""Scoring claims with the fraud model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull
from pyspark.sql.types import IntegerType

from claimsift import schemas
from claimsift.functions.aggregates import alias_columns, divide_or_zero
from claimsift.functions.draws import uniform
from claimsift.functions.features import (
    NUMERIC_FEATURES,
    build_flag_features,
    is_labelled,
)
from claimsift.functions.risk import (
    FRAUD_THRESHOLD,
    REVIEW_THRESHOLD,
    risk_level,
    rule_score,
)
from claimsift.model.forest import SCORE_COLUMN, FraudModel
from claimsift.model.training_set import SEED, TARGET
from claimsift.plans.claims import with_parsed_dates
from claimsift.schemas import LABEL

DEFAULT_CLAIM_ID = "unknown"
TRIAL_MODEL_SHARE = 0.2

# Lineage columns identifying the model that produced each stored prediction.
LINEAGE_FIELDS = {"model_version": IntegerType(), "training_date": schemas.DATE}

PROCESSED_PREDICTIONS_SCHEMA = schemas.columns(
    claim_id=schemas.TEXT,
    processing_timestamp=schemas.TIMESTAMP,
    label=schemas.INTEGER,
    **LINEAGE_FIELDS,
    fraud_score=schemas.NUMBER,
    is_fraud=schemas.BOOLEAN,
    risk_level=schemas.TEXT,
)


def verdict_columns() -> dict[str, Column]:
    """Return the ``is_fraud`` and ``risk_level`` columns derived from the fraud probability."""
    score = col(SCORE_COLUMN)
    return {
        "is_fraud": FRAUD_THRESHOLD.passed_by(score),
        "risk_level": risk_level(score),
    }


def score_claims(claims: DataFrame, model: FraudModel) -> DataFrame:
    """Add probability, prediction, risk level and lineage to a batch or stream without a shuffle."""
    release = model.release
    values = (release.version, release.trained_at.date()) if release else (None, None)
    lineage = {
        name: lit(value).cast(LINEAGE_FIELDS[name])
        for name, value in zip(LINEAGE_FIELDS, values)
    }
    return model.score(claims.withColumns(build_flag_features())).withColumns(
        verdict_columns() | lineage
    )


def score_incoming(incoming_df: DataFrame, model: FraudModel) -> DataFrame:
    """Return predictions for raw incoming claims, along with the numeric features used."""
    return score_claims(with_parsed_dates(incoming_df), model).select(
        coalesce("claim_id", lit(DEFAULT_CLAIM_ID)).alias("claim_id"),
        *(zeroifnull(name).alias(name) for name in NUMERIC_FEATURES),
        col(LABEL).alias("label"),
        SCORE_COLUMN,
        *verdict_columns(),
        *LINEAGE_FIELDS,
    )


def score_processed(claims: DataFrame, model: FraudModel) -> DataFrame:
    """Return predictions for rows of the claims table."""
    scored_df = score_claims(claims, model).withColumnRenamed(LABEL, "label")
    return scored_df.select(*PROCESSED_PREDICTIONS_SCHEMA.names)


def trial(
    incoming_df: DataFrame, model: FraudModel, model_fraction: float = TRIAL_MODEL_SHARE
) -> DataFrame:
    """Run an A/B test on labelled claims, routing a fraction to the model and the rest to rules.

    Arm assignment depends only on the claim ID, so it is deterministic across runs, and increasing
    the fraction only moves claims into the model arm.
    """
    labelled_df = with_parsed_dates(
        incoming_df.filter(col("claim_id").isNotNull() & is_labelled())
    )
    in_model_arm = uniform(SEED, "trial arm", "claim_id") < model_fraction
    is_flagged = when(
        in_model_arm, REVIEW_THRESHOLD.passed_by(col(SCORE_COLUMN))
    ).otherwise(FRAUD_THRESHOLD.passed_by(rule_score()))
    result_cols = {
        TARGET: col(LABEL).cast("int"),
        "arm": when(in_model_arm, "model").otherwise("rules"),
        "rule_score": rule_score(),
        "model_score": when(in_model_arm, col(SCORE_COLUMN)),
        "flagged": is_flagged,
    }
    return score_claims(labelled_df, model).select(
        "claim_id", *alias_columns(result_cols)
    )


def summarize_trial(trial_df: DataFrame) -> DataFrame:
    """Return the size, precision and recall of each arm of an A/B test."""
    is_flagged = col("flagged")
    is_fraud = col(TARGET) == 1
    true_positives = count_if(is_flagged & is_fraud)
    return trial_df.groupBy("arm").agg(
        count("*").alias("claim_count"),
        count_if(is_flagged).alias("flagged_count"),
        divide_or_zero(true_positives, count_if(is_flagged)).alias("precision_score"),
        divide_or_zero(true_positives, count_if(is_fraud)).alias("recall_score"),
    )
