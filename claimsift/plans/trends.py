"""Fraud trends over time, regions and procedures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    lag,
    lit,
    sequence,
    try_divide,
    when,
)

from claimsift.functions.aggregates import alias_columns
from claimsift.functions.clock import to_utc_date, utc_month_start
from claimsift.functions.features import is_labelled, is_labelled_fraud
from claimsift.functions.risk import risk_level
from claimsift.functions.text import is_placeholder

TRAILING_DAYS = 7

_PROCESSING_TIME_COL = "processing_timestamp"


def _drop_undated(claims: DataFrame) -> DataFrame:
    return claims.filter(col(_PROCESSING_TIME_COL).isNotNull())


def _label_counts() -> dict[str, Column]:
    return {
        "labelled_count": count_if(is_labelled()),
        "fraud_count": count_if(is_labelled_fraud()),
    }


def _trend_aggregates() -> dict[str, Column]:
    return {
        "claim_count": count("*"),
        "flagged_count": count_if("high_risk_flag"),
        **_label_counts(),
        "fraud_amount": F.sum(
            when(is_labelled_fraud(), col("claim_amount")).otherwise(0.0)
        ),
    }


def _with_fraud_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("fraud_rate", try_divide("fraud_count", "labelled_count"))


def aggregate_by_day(claims: DataFrame) -> DataFrame:
    """Aggregate claims, flags and fraud by day, with a rolling fraud rate over 7 calendar days."""
    measures = _trend_aggregates()
    daily = (
        _drop_undated(claims)
        .groupBy(to_utc_date(_PROCESSING_TIME_COL).alias("day"))
        .agg(*alias_columns(measures))
    )
    # Explode each day into one row per report date whose trailing window includes it.
    report_date = explode(sequence("day", date_add("day", TRAILING_DAYS - 1)))
    is_report_date = col("day") == col("report_date")
    trailing_rate = try_divide(F.sum("fraud_count"), F.sum("labelled_count"))
    windowed = (
        daily.withColumn("report_date", report_date)
        .groupBy("report_date")
        .agg(
            *(F.max(when(is_report_date, col(name))).alias(name) for name in measures),
            trailing_rate.alias("fraud_rate_7d"),
        )
        .filter(col("claim_count").isNotNull())
    )
    return _with_fraud_rate(windowed).select(
        "report_date", *measures, "fraud_rate", "fraud_rate_7d"
    )


def aggregate_by_region(claims: DataFrame) -> DataFrame:
    """Aggregate fraud by month, region and place of service; region subtotals have a null place."""
    region_col = "provider_region"
    place_col = "place_of_service"
    measures = _trend_aggregates()

    def fill_unknown(name: str) -> Column:
        return (
            when(~is_placeholder(col(name)), col(name)).otherwise("UNKNOWN").alias(name)
        )

    return _with_fraud_rate(
        _drop_undated(claims)
        .groupBy(
            utc_month_start(_PROCESSING_TIME_COL).alias("month_start"),
            fill_unknown(region_col),
            fill_unknown(place_col),
        )
        .agg(*alias_columns(measures))
        .withColumn(place_col, explode(array(place_col, lit(None))))
        .groupBy("month_start", region_col, place_col)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def aggregate_by_procedure(claims: DataFrame) -> DataFrame:
    """Compute the monthly fraud rate per procedure code, along with the previous month's rate."""
    monthly = (
        _drop_undated(claims)
        .withColumn("month_start", utc_month_start(_PROCESSING_TIME_COL))
        .withColumn("procedure_code", explode(array_distinct("procedure_codes")))
        .filter(col("procedure_code").isNotNull())
        .groupBy("procedure_code", "month_start")
        .agg(count("*").alias("claim_count"), *alias_columns(_label_counts()))
    )
    window = Window.partitionBy("procedure_code").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    previous_rate = when(is_consecutive, lag("fraud_rate").over(window))
    return _with_fraud_rate(monthly).withColumn("previous_rate", previous_rate)


def aggregate_by_risk_level(claims: DataFrame) -> DataFrame:
    """Aggregate claim counts, amounts and observed fraud by the stored score's risk level."""
    by_level = claims.groupBy(
        risk_level(col("fraud_risk_score")).alias("risk_level")
    ).agg(
        count("*").alias("claim_count"),
        F.sum("claim_amount").alias("total_amount"),
        avg("fraud_risk_score").alias("mean_score"),
        *alias_columns(_label_counts()),
    )
    return _with_fraud_rate(by_level)
