"""Training data preparation and profiling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, isnull, lit, posexplode

from claimsift.functions.aggregates import (
    approximate_quantiles,
    explode_records,
    alias_columns,
)
from claimsift.functions.features import (
    FEATURES,
    NUMERIC_FEATURES,
    build_flag_features,
    is_labelled,
)
from claimsift.operators.cumulative import compute_exact_medians
from claimsift.operators.distributions import unpivot_features
from claimsift.operators.neighbours import find_nearest_neighbours
from claimsift.operators.oversampling import DEFAULT_NEIGHBOUR_COUNT, oversample
from claimsift.operators.ranking import first_per_group
from claimsift.operators.sampling import stratified_split
from claimsift.schemas import LABEL

TARGET = "is_fraud"
SEED = 42
TEST_SHARE = 0.2

# Claims missing any of these are dropped. Nulls in the other numeric features are imputed.
REQUIRED_FEATURES = ("claim_amount", "patient_age")
IMPUTED_FEATURES = tuple(
    name for name in NUMERIC_FEATURES if name not in REQUIRED_FEATURES
)


def training_rows(claims: DataFrame) -> DataFrame:
    """Return the valid labelled claims with their features and ``TARGET``, without imputation."""
    valid_df = claims.filter(is_labelled())
    for name in REQUIRED_FEATURES:
        valid_df = valid_df.filter(col(name).isNotNull())
    return valid_df.select(
        "claim_id",
        "processing_timestamp",
        *NUMERIC_FEATURES,
        *alias_columns(build_flag_features()),
        col(LABEL).cast("int").alias(TARGET),
    )


def missing_counts(rows: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and the null count of each feature that contains nulls."""
    row_count, *null_counts = rows.select(
        F.count("*"), *(count_if(isnull(n)) for n in FEATURES)
    ).first()
    return row_count, {
        name: count for name, count in zip(FEATURES, null_counts) if count
    }


def fill_values(rows: DataFrame) -> dict[str, float]:
    """Return the exact median of each of the ``IMPUTED_FEATURES``, or 0 if it has no values."""
    return _compute_medians(rows, IMPUTED_FEATURES)


def compute_feature_medians(rows: DataFrame) -> dict[str, float]:
    """Return the exact median of every feature. Median imputation would not change the result."""
    return _compute_medians(rows, FEATURES)


def _compute_medians(rows: DataFrame, features: Sequence[str]) -> dict[str, float]:
    medians_df = compute_exact_medians(
        unpivot_features(rows, [], features), ["feature"], "value"
    )
    return {**dict.fromkeys(features, 0.0), **dict(medians_df.collect())}


def impute_missing(
    rows: DataFrame, values: Mapping[str, float] | None = None
) -> DataFrame:
    """Return ID, features and ``TARGET``, imputing nulls with ``values`` or the input's medians."""
    values = fill_values(rows) if values is None else values
    imputed_cols = {name: coalesce(name, lit(value)) for name, value in values.items()}
    return rows.withColumns(imputed_cols).select("claim_id", *FEATURES, TARGET)


def split(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``split_name`` for a stratified split that holds out 20% of each class for testing."""
    return stratified_split(rows, TARGET, TEST_SHARE, seed)


def balance_classes(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Oversample imputed data with synthetic minority rows until both classes are the same size."""
    return oversample(rows, "claim_id", FEATURES, TARGET, seed)


def find_similar_frauds(
    rows: DataFrame, k: int = DEFAULT_NEIGHBOUR_COUNT, reach: float = 1.0
) -> DataFrame:
    """Find each fraud claim's ``k`` nearest fraud neighbours in imputed data.

    A ``reach`` of 1 is exact. Claims are deduplicated by ID, keeping the feature vector that sorts first.
    """
    fraud_df = first_per_group(rows.filter(col(TARGET) == 1), ["claim_id"], FEATURES)
    neighbours_df = find_nearest_neighbours(
        fraud_df, "claim_id", FEATURES, k, reach=reach
    )
    return neighbours_df.select(
        "id", posexplode("neighbours").alias("position", "neighbour")
    ).select(
        col("id").alias("claim_id"),
        (col("position") + 1).alias("neighbour_rank"),
        col("neighbour.id").alias("neighbour_claim_id"),
        "neighbour.distance",
    )


def profile_features(rows: DataFrame) -> DataFrame:
    """Return the null count, sum, mean and exact median of each feature and of ``TARGET``."""
    column_names = (*FEATURES, TARGET)
    column_stats = (
        {
            "column_name": name,
            "row_count": F.count("*"),
            "null_count": count_if(isnull(name)),
            "value_sum": F.sum(col(name).cast("double")),
            "value_mean": avg(name),
        }
        for name in column_names
    )
    medians_df = compute_exact_medians(
        unpivot_features(rows, [], column_names), ["feature"], "value"
    )
    return rows.select(explode_records(column_stats)).join(
        medians_df.toDF("column_name", "value_median"), "column_name", "left"
    )


def compute_quantiles_by_class(rows: DataFrame) -> DataFrame:
    """Return the approximate quartiles and 99th percentile of each numeric feature per class."""
    grouped = unpivot_features(rows, [TARGET], NUMERIC_FEATURES).groupBy(
        TARGET, "feature"
    )
    return grouped.agg(
        F.count("*").alias("value_count"),
        *approximate_quantiles(col("value"), p25=0.25, p50=0.5, p75=0.75, p99=0.99),
    )
