"""The model's seven features, defined once for training, scoring and drift monitoring."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from claimsift.schemas import LABEL

NUMERIC_FEATURES = ("claim_amount", "patient_age", "days_to_submission")

# Flag name -> (column, value). The flag is 1 on an exact match, otherwise 0.
FLAG_FEATURES = {
    "status_denied": ("claim_status", "DENIED"),
    "status_paid": ("claim_status", "PAID"),
    "is_er": ("place_of_service", "ER"),
    "is_inpatient": ("place_of_service", "Inpatient"),
}

FEATURES = (*NUMERIC_FEATURES, *FLAG_FEATURES)


def build_flag_features() -> dict[str, Column]:
    """Build the four binary feature columns, which are never null."""
    return {
        flag: col(column).eqNullSafe(value).cast("int")
        for flag, (column, value) in FLAG_FEATURES.items()
    }


def is_labelled() -> Column:
    """Return whether a claim's label is 0 or 1. Any other value counts as unlabelled."""
    return col(LABEL).isin(0, 1)


def is_labelled_fraud() -> Column:
    """Return whether a claim is labelled as fraud."""
    return col(LABEL) == 1
