"""Two-sample Kolmogorov-Smirnov tests over sliding time windows.

Successive windows overlap almost entirely, so building each sample would multiply the row count by
the window length. Instead, the value counts are range-partitioned into slices once. For each slice
and test, the difference between the two empirical CDFs is summarized by its net change, maximum
and minimum. Combining those summaries in order gives the exact statistic.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from claimsift import schemas
from claimsift.operators.distributions import with_p_value
from claimsift.operators.slices import SLICE_COL, assign_range_slices
from claimsift.schemas import INTEGER, NUMBER, TEXT

AgeRange = tuple[int, int]

_SUMMARY_SCHEMA = schemas.columns(
    feature=TEXT,
    moment=INTEGER,
    lowest_value=NUMBER,
    baseline_count=INTEGER,
    recent_count=INTEGER,
    change=NUMBER,
    highest=NUMBER,
    lowest=NUMBER,
)


def sliding_ks_tests(
    counts: DataFrame, eval_times: Sequence[int], baseline: AgeRange, recent: AgeRange
) -> DataFrame:
    """Compute sample sizes, ``ks_statistic`` and ``p_value`` per ``feature`` and ``moment``.

    ``counts`` holds a ``count`` per ``feature``, ``value`` and integer time step ``moment``. At
    each of ``eval_times``, the two samples are the rows whose age falls in ``baseline`` and in
    ``recent``, both inclusive (max age, min age) ranges. Tests with an empty sample are omitted.
    """
    sliced, num_slices = assign_range_slices(counts, "value")
    # Safe to collect: one row per feature and time step, regardless of data volume.
    totals = (
        sliced.groupBy("feature", "moment").agg(F.sum("count").alias("count")).toArrow()
    )
    summary_cols = _SUMMARY_SCHEMA.names

    def get_window_counts(table: pa.Table, eval_time: int) -> list[np.ndarray]:
        age = eval_time - table["moment"].to_numpy()
        count = table["count"].to_numpy()
        return [
            count * ((min_age <= age) & (age <= max_age))
            for max_age, min_age in (baseline, recent)
        ]

    def summarize_slice(slice_table: pa.Table) -> pa.Table:
        slice_table = slice_table.sort_by("value").combine_chunks()
        feature = slice_table["feature"][0].as_py()
        values = slice_table["value"].to_numpy()
        feature_totals = totals.filter(pc.field("feature") == feature).combine_chunks()
        # Tied values form a single CDF step, so evaluate the difference only after the last one.
        step_idx = np.flatnonzero(np.append(values[1:] != values[:-1], True))
        summaries = []
        for eval_time in eval_times:
            n, m = (
                int(sample.sum())
                for sample in get_window_counts(feature_totals, eval_time)
            )
            if n and m:
                baseline_counts, recent_counts = get_window_counts(
                    slice_table, eval_time
                )
                cdf_diff = (
                    baseline_counts.cumsum()[step_idx] / n
                    - recent_counts.cumsum()[step_idx] / m
                )
                summary = (
                    feature,
                    eval_time,
                    values[0],
                    n,
                    m,
                    cdf_diff[-1],
                    cdf_diff.max(),
                    cdf_diff.min(),
                )
                summaries.append(dict(zip(summary_cols, summary)))
        return pa.Table.from_pylist(summaries)

    slice_groups = sliced.repartition(num_slices, "feature", SLICE_COL).groupBy(
        "feature", SLICE_COL
    )
    window = Window.partitionBy("feature", "moment").orderBy("lowest_value")
    offset = F.sum("change").over(window) - col("change")
    return with_p_value(
        slice_groups.applyInArrow(summarize_slice, _SUMMARY_SCHEMA)
        .withColumn("gap", greatest(offset + col("highest"), -offset - col("lowest")))
        .groupBy("feature", "moment", "baseline_count", "recent_count")
        .agg(F.max("gap").alias("ks_statistic"))
    )
