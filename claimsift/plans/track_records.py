"""Point-in-time provider and patient history features for each claim."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, try_divide, when

from claimsift.functions.features import is_labelled, is_labelled_fraud
from claimsift.operators.ranking import first_per_group
from claimsift.operators.trailing import with_trailing_sums
from claimsift.schemas import LABEL
from claimsift.sources.scratch import materialize

PROVIDER_LOOKBACK = timedelta(days=7)
PATIENT_LOOKBACK = timedelta(days=30)

_PROCESSING_TIME_COL = "processing_timestamp"
# Sort order for deduplication: the first row per claim is kept.
_DEDUP_ORDER = (
    _PROCESSING_TIME_COL,
    "claim_amount",
    "provider_id",
    "patient_id",
    LABEL,
)


def with_history_features(claims: DataFrame) -> DataFrame:
    """Deduplicate timestamped claims and add aggregates over claims processed strictly earlier.

    A claim's own label and all later data are excluded to prevent leakage in training.
    """
    dated = claims.filter(col(_PROCESSING_TIME_COL).isNotNull()).select(
        "claim_id", *_DEDUP_ORDER
    )
    deduped = materialize(
        first_per_group(dated, ["claim_id"], [*map(asc_nulls_last, _DEDUP_ORDER)])
    )
    one = lit(1)
    provider_measures = {
        "provider_claims": one,
        "labelled": when(is_labelled(), one).otherwise(0),
        "frauds": when(is_labelled_fraud(), one).otherwise(0),
    }
    patient_measures = {
        "patient_claims_30d": one,
        "patient_amount_30d": col("claim_amount"),
    }
    provider_windows = {
        None: provider_measures,
        PROVIDER_LOOKBACK: {"provider_claims_7d": one},
    }
    provider_features = materialize(
        with_trailing_sums(
            deduped, "provider_id", _PROCESSING_TIME_COL, provider_windows
        )
    )
    features = with_trailing_sums(
        provider_features,
        "patient_id",
        _PROCESSING_TIME_COL,
        {PATIENT_LOOKBACK: patient_measures},
    )
    return features.select(
        "claim_id",
        "provider_id",
        "patient_id",
        _PROCESSING_TIME_COL,
        "provider_claims",
        try_divide("frauds", "labelled").alias("provider_fraud_rate"),
        "provider_claims_7d",
        *patient_measures,
    )
