"""Deduplication and ranking of the claims history, which may hold multiple rows per claim."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from claimsift import schemas
from claimsift.functions.aggregates import asc_nulls_last_keys
from claimsift.operators.ranking import descending, first_per_group, sort_with_rank

# Sort keys that order a claim's rows by arrival.
ARRIVAL_ORDER = (
    "ingest_ts",
    "processing_timestamp",
    "claim_amount",
    "claim_status",
    "patient_id",
    "provider_id",
)

# Sort keys that order a claim's messages by publish time.
PUBLISH_ORDER = ("processing_timestamp", "message_id")


def deduplicate_by_publish_order(claims: DataFrame) -> DataFrame:
    """Deduplicate claims parsed from messages, keeping the first per id by ``PUBLISH_ORDER``."""
    return first_per_group(claims, ["claim_id"], PUBLISH_ORDER)


def deduplicate_by_arrival_order(claims: DataFrame) -> DataFrame:
    """Keep each claim's first row by ``ARRIVAL_ORDER`` and add its original ``row_count``."""
    # Break ties on the remaining columns so the result is independent of input order.
    tiebreaker_cols = [
        name
        for name in schemas.CLAIMS.names
        if name not in ("claim_id", *ARRIVAL_ORDER)
    ]
    first_row = F.min(struct(*asc_nulls_last_keys(*ARRIVAL_ORDER), *tiebreaker_cols))
    return (
        claims.groupBy("claim_id")
        .agg(first_row.alias("first"), count("*").alias("row_count"))
        .select("claim_id", "first.*", "row_count")
        .select(*schemas.CLAIMS.names, "row_count")
    )


def rank_flagged_claims(claims: DataFrame) -> DataFrame:
    """Rank and sort all flagged rows by descending risk score."""
    flagged = claims.filter("high_risk_flag").select(
        "claim_id", "claim_amount", "fraud_risk_score", "provider_region"
    )
    order = descending(
        "fraud_risk_score", "claim_id", "claim_amount", "provider_region"
    )
    return sort_with_rank(flagged, order)
