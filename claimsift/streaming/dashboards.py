"""Streaming aggregations that maintain the dashboard summary tables.

No watermarks are used, so late rows are always included; state is one small row per key. Each
micro-batch upserts the latest values of its updated keys, so replays after a failure are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from claimsift import schemas
from claimsift.functions.clock import to_utc_date
from claimsift.operators.joins import join_lookup
from claimsift.plans.alerts import (
    is_creation,
    is_resolution,
    turnaround,
    resolution_sort_key,
)
from claimsift.plans.master_data import provider_aggregates
from claimsift.plans.messages import validate_messages, is_valid, with_ingested_columns
from claimsift.schemas import TIMESTAMP, INTEGER, NUMBER, TEXT
from claimsift.sources.day_table import DayTable
from claimsift.sources.keyed_table import KeyedTable
from claimsift.streaming.runner import StreamRunner

WINDOW_SECONDS = 60

WINDOW_COUNTS = schemas.columns(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    claim_count=INTEGER,
    error_count=INTEGER,
    high_risk_count=INTEGER,
)
PROVIDER_TOTALS = schemas.columns(
    provider_id=TEXT,
    total_claims=INTEGER,
    flagged_claims=INTEGER,
    total_amount=NUMBER,
    risk_score=NUMBER,
    last_processed=TIMESTAMP,
)
ALERT_STATES = schemas.columns(
    alert_id=TEXT,
    created_at=TIMESTAMP,
    resolved_at=TIMESTAMP,
    resolution=TEXT,
    turnaround=TEXT,
)
_RESOLUTIONS = schemas.columns(
    alert_id=TEXT, request_id=INTEGER, request_ts=TIMESTAMP, resolution=TEXT
)


def window_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of message counts per window."""
    return KeyedTable(spark, path, WINDOW_COUNTS, "window_start")


def provider_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of running totals per provider."""
    return KeyedTable(spark, path, PROVIDER_TOTALS, "provider_id")


def alert_states_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of turnaround status per alert."""
    return KeyedTable(spark, path, ALERT_STATES, "alert_id")


def start_window_counts(
    messages: DataFrame,
    table: KeyedTable,
    runner: StreamRunner,
    seconds: int = WINDOW_SECONDS,
) -> StreamingQuery:
    """Count valid, invalid and high-risk deliveries in tumbling windows over publish time."""
    counts = (
        with_ingested_columns(validate_messages(messages))
        .groupBy(window("publish_time", f"{seconds} seconds"))
        .agg(
            count_if(is_valid()).alias("claim_count"),
            count_if(~is_valid()).alias("error_count"),
            count_if(is_valid() & col("high_risk_flag")).alias("high_risk_count"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    return _start_upsert_stream(counts, table, runner)


def start_provider_totals(
    claims: DataFrame, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain each provider's claim counts, total amount and mean risk score."""
    totals = claims.groupBy("provider_id").agg(
        *provider_aggregates(),
        F.sum("claim_amount").alias("total_amount"),
        F.max("processing_timestamp").alias("last_processed"),
    )
    return _start_upsert_stream(totals, table, runner)


def _start_upsert_stream(
    aggregates: DataFrame, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    return runner.for_each_batch(
        aggregates, lambda batch_df, _: table.upsert(batch_df), "update"
    )


def start_alert_turnaround(
    requests: DataFrame, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Track each alert's creation, first resolution and turnaround, allowing out-of-order events.

    State holds each alert's creation time and earliest resolution, which is almost always enough.
    However, a resolution that predates the creation is invalid, and any later one may then be the
    first valid one. A list of all resolutions could exceed a task's memory, so they are stored in a
    date-partitioned table and state holds only their dates. A lookup reads at most two of those
    partitions per alert, regardless of the length of the history.
    """
    spark = requests.sparkSession
    history = DayTable(
        spark, f"{runner.checkpoint}/verdicts", _RESOLUTIONS, "request_ts"
    )
    history.create_if_missing()

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        history.append(
            batch_df.filter(isnull("state")).drop("state").distinct(), load_id
        )
        updated_states = batch_df.filter(isnotnull("state.created_at")).select(
            "state.*"
        )
        table.upsert(turnaround(_with_resolutions(updated_states, history)))

    events = requests.filter(
        col("alert_id").isNotNull() & (is_creation() | is_resolution())
    )
    request_ts = col("request_ts")
    states = events.groupBy("alert_id").agg(
        F.min(when(is_creation(), request_ts)).alias("created_at"),
        F.min(when(is_resolution(), resolution_sort_key())).alias("verdict"),
        F.max(when(is_resolution(), request_ts)).alias("last_verdict_at"),
        collect_set(when(is_resolution(), to_utc_date(request_ts))).alias(
            "verdict_days"
        ),
    )
    resolutions = events.filter(is_resolution()).select(*_RESOLUTIONS.names)
    state_updates = states.select(struct("*").alias("state"))
    combined = resolutions.unionByName(state_updates, allowMissingColumns=True)
    return runner.for_each_batch(combined, process_batch, "update")


def _with_resolutions(states: DataFrame, history: DayTable) -> DataFrame:
    """Return each alert with its earliest resolution at or after creation, as ``verdict``."""
    created_at = col("created_at")
    is_in_order = col("verdict.request_ts") >= created_at
    from_state = states.select(
        "alert_id", created_at, when(is_in_order, col("verdict")).alias("verdict")
    )
    needs_lookup = states.filter(~is_in_order & (col("last_verdict_at") >= created_at))
    candidate_days = sort_array(
        F.filter("verdict_days", lambda day: day >= to_utc_date(created_at))
    )
    # Safe to collect: the result is bounded by the number of distinct dates.
    days = [
        day
        for (day,) in needs_lookup.select(explode(F.slice(candidate_days, 1, 2)))
        .distinct()
        .collect()
    ]
    if not days:
        return from_state
    from_history = (
        join_lookup(
            history.read_days(days),
            needs_lookup.select("alert_id", created_at),
            ["alert_id"],
        )
        .filter(col("request_ts") >= created_at)
        .select("alert_id", created_at, resolution_sort_key().alias("verdict"))
    )
    return (
        from_state.union(from_history)
        .groupBy("alert_id", created_at)
        .agg(F.min("verdict").alias("verdict"))
    )
