"""Anomaly detection for providers, members and billing patterns."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    date_sub,
    datediff,
    explode,
    lit,
    min_by,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from claimsift.functions.clock import utc_week_start
from claimsift.operators.components import connected_components
from claimsift.operators.joins import join_lookup
from claimsift.plans.alerts import is_open
from claimsift.sources.scratch import materialize

# Minimum number of claims needed to establish a pattern.
MIN_CLAIMS = 10

# A standard deviation below this fraction of the mean is floating-point error, not real variation.
_ROUNDING_TOLERANCE = 1e-12


def compare_providers_to_peers(
    claims: DataFrame,
    providers: DataFrame,
    min_claims: int = MIN_CLAIMS,
    max_z_score: float = 3.0,
) -> DataFrame:
    """Compute the z-score of each provider's mean claim amount among providers of the same type."""
    provider_types = providers.select("provider_id", "provider_type").dropna()
    provider_means = materialize(
        claims.groupBy("provider_id")
        .agg(
            count("*").alias("claim_count"),
            _stable_mean("claim_amount").alias("mean_amount"),
        )
        .filter(col("claim_count") >= min_claims)
        .join(provider_types, "provider_id")
        .select("provider_id", "provider_type", "claim_count", "mean_amount")
    )
    stddev = stddev_pop("mean_amount")
    is_rounding_error = stddev <= _ROUNDING_TOLERANCE * F.abs(avg("mean_amount"))
    peer_stats = provider_means.groupBy("provider_type").agg(
        _stable_mean("mean_amount").alias("peer_mean"),
        when(is_rounding_error, 0.0).otherwise(stddev).alias("peer_stddev"),
    )
    z_score = try_divide(col("mean_amount") - col("peer_mean"), "peer_stddev")
    anomaly_cols = {
        "z_score": z_score,
        "is_anomaly": (z_score > max_z_score).eqNullSafe(True),
    }
    return join_lookup(provider_means, peer_stats, ["provider_type"]).withColumns(
        anomaly_cols
    )


def _stable_mean(col_name: str) -> Column:
    """Compute the mean, avoiding rounding error when all values are equal (e.g. a flat fee)."""
    return when(F.min(col_name) == F.max(col_name), F.min(col_name)).otherwise(
        avg(col_name)
    )


def _day_window(key: str, date_col: str) -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by date, with range offsets in days."""
    return Window.partitionBy(key).orderBy(unix_date(date_col))


def detect_volume_spikes(
    claims: DataFrame, min_claims: int = MIN_CLAIMS, weeks: int = 4
) -> DataFrame:
    """Find weeks in which a provider had more claims than in the preceding ``weeks`` combined.

    The first ``weeks`` weeks of data are excluded because their lookback window is incomplete.
    """
    dated_claims = claims.filter(col("processing_timestamp").isNotNull())
    first_week = dated_claims.select(
        utc_week_start(F.min("processing_timestamp"))
    ).scalar()
    lookback_days = 7 * weeks
    lookback_window = _day_window("provider_id", "week_start").rangeBetween(
        -lookback_days, -1
    )
    claim_count = col("claim_count")
    return (
        dated_claims.groupBy(
            "provider_id", utc_week_start("processing_timestamp").alias("week_start")
        )
        .agg(count_distinct("claim_id").alias("claim_count"))
        .withColumn("prior_count", zeroifnull(F.sum(claim_count).over(lookback_window)))
        .filter((claim_count >= min_claims) & (claim_count > col("prior_count")))
        .filter(datediff("week_start", first_week) >= lookback_days)
    )


def detect_overutilization(
    claims: DataFrame, min_claims: int = MIN_CLAIMS, days: int = 30
) -> DataFrame:
    """Return the peak period of each member with at least ``min_claims`` claims within ``days``.

    The window runs over daily counts rather than claims, so the date range bounds its size.
    """
    dated_claims = claims.filter(col("service_date").isNotNull())
    rolling_window = _day_window("patient_id", "service_date").rangeBetween(1 - days, 0)
    peak_period_end = min_by("service_date", struct(-col("in_period"), "service_date"))
    period_dates = sequence(date_sub("period_end", days - 1), "period_end")
    peak_days = (
        dated_claims.groupBy("patient_id", "service_date")
        .count()
        .withColumn("in_period", F.sum("count").over(rolling_window))
        .filter(col("in_period") >= min_claims)
        .groupBy("patient_id")
        .agg(peak_period_end.alias("period_end"))
        .withColumn("service_date", explode(period_dates))
    )
    return (
        join_lookup(dated_claims, peak_days, ["patient_id", "service_date"])
        .groupBy("patient_id", "period_end")
        .agg(
            count("*").alias("claim_count"),
            count_distinct("provider_id").alias("provider_count"),
            F.sum("claim_amount").alias("total_amount"),
        )
    )


def detect_duplicate_billing(claims: DataFrame) -> DataFrame:
    """Find services billed under multiple claim IDs and compute the overbilled amount."""
    service_keys = [
        "patient_id",
        "provider_id",
        "service_date",
        "claim_amount",
        "procedure_codes",
    ]
    normalized_codes = sort_array(array_except("procedure_codes", array(lit(None))))
    eligible_claims = (
        claims.filter(col("service_date").isNotNull())
        .withColumn("procedure_codes", normalized_codes)
        .filter(array_size("procedure_codes") > 0)
    )
    claim_count = array_size("claim_ids").cast("bigint")
    # The collect_set aggregation sorts by the grouping key. A leading hash short-circuits most
    # comparisons, which similar IDs would not.
    return (
        eligible_claims.groupBy(xxhash64(*service_keys).alias("hash"), *service_keys)
        .agg(sort_array(collect_set("claim_id")).alias("claim_ids"))
        .filter(claim_count > 1)
        .drop("hash")
        .withColumns(
            {
                "claim_count": claim_count,
                "excess_amount": col("claim_amount") * (claim_count - 1),
            }
        )
    )


def group_into_cases(claims: DataFrame, alerts: DataFrame) -> DataFrame:
    """Group claims with open alerts into cases connected by shared patients or providers.

    A provider's claims always belong to one case, so the graph needs only provider nodes. Each
    patient's providers are linked to the one with the lowest ID, which takes at most one edge per
    claim and avoids generating all pairs.
    """
    alerted_ids = alerts.filter(is_open()).select("claim_id").distinct()
    flagged_claims = materialize(
        claims.join(alerted_ids, "claim_id", "left_semi").select(
            "claim_id", "patient_id", "provider_id", "claim_amount"
        )
    )
    edge_targets = flagged_claims.groupBy("patient_id").agg(
        F.min("provider_id").alias("target")
    )
    edges = join_lookup(flagged_claims, edge_targets, ["patient_id"]).withColumnRenamed(
        "provider_id", "source"
    )
    components = connected_components(edges).withColumnRenamed("node", "provider_id")
    provider_stats = materialize(
        flagged_claims.groupBy("provider_id")
        .agg(
            F.min("claim_id").alias("first_claim"),
            count("*").alias("claims"),
            F.sum("claim_amount").alias("amount"),
        )
        .join(components, "provider_id", "left")
        .withColumn("component", coalesce("component", "provider_id"))
    )
    case_totals = provider_stats.groupBy("component").agg(
        F.min("first_claim").alias("case_id"),
        F.sum("claims").alias("case_claims"),
        count("*").alias("case_providers"),
        F.sum("amount").alias("case_amount"),
    )
    provider_cases = join_lookup(
        provider_stats.select("provider_id", "component"), case_totals, ["component"]
    )
    claim_cases = join_lookup(
        flagged_claims.select("claim_id", "provider_id"),
        provider_cases,
        ["provider_id"],
    )
    return claim_cases.drop("provider_id", "component")
