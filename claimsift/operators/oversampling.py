"""Binary class balancing by synthetic oversampling (SMOTE; Chawla et al., JAIR 2002)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, get, lit, struct

from claimsift.functions.draws import random_index, uniform
from claimsift.operators.neighbours import find_nearest_neighbours
from claimsift.operators.ranking import RANK_COL, rank_all
from claimsift.operators.slices import get_slice_count
from claimsift.sources.scratch import materialize

DEFAULT_NEIGHBOUR_COUNT = 5


def class_sizes(rows: DataFrame, label: str) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1."""
    return tuple(rows.agg(*(count_if(col(label) == value) for value in (0, 1))).first())


def oversample(
    rows: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    label: str,
    seed: int,
    k: int = DEFAULT_NEIGHBOUR_COUNT,
) -> DataFrame:
    """Return all rows plus enough synthetic minority-class rows to balance the classes.

    Each synthetic row is interpolated, by a random fraction ``gap``, between a random minority row
    and a random one of its ``k`` nearest minority neighbours. It holds both IDs and is flagged
    ``is_synthetic``. No rows are added if the minority class has ``k`` or fewer rows.
    """
    neighbour_id_col = f"neighbour_{id_col}"
    original = rows.select(
        id_col,
        lit(None).cast(rows.schema[id_col].dataType).alias(neighbour_id_col),
        lit(None).cast("double").alias("gap"),
        lit(False).alias("is_synthetic"),
        *(col(name).cast("double") for name in feature_cols),
        label,
    )
    sizes = class_sizes(rows, label)
    minority_count = min(sizes)
    synthetic_count = max(sizes) - min(sizes)
    if not synthetic_count or minority_count <= k:
        return original

    minority_label = sizes.index(minority_count)
    minority = rows.filter(col(label) == minority_label).select(id_col, *feature_cols)
    ranked = rank_all(minority, minority.columns).withColumn(
        "row", struct(RANK_COL, id_col)
    )
    base_rows = materialize(find_nearest_neighbours(ranked, "row", feature_cols, k))

    spark = rows.sparkSession
    draws = spark.range(
        synthetic_count, numPartitions=get_slice_count(spark, synthetic_count)
    ).toDF("draw")
    base_rank = 1 + random_index(minority_count, seed, "base", "draw")
    neighbour = get(
        "neighbours", random_index(k, seed, "neighbour", "draw").cast("int")
    )
    pairs = draws.join(base_rows, base_rank == col("id")[RANK_COL]).withColumns(
        {"neighbour": neighbour, "gap": uniform(seed, "gap", "draw")}
    )
    start = col("point")
    end = col("neighbour.point")
    gap = col("gap")
    synthetic = pairs.select(
        col("id")[id_col].alias(id_col),
        col("neighbour.id")[id_col].alias(neighbour_id_col),
        "gap",
        lit(True).alias("is_synthetic"),
        *(
            (start[i] + gap * (end[i] - start[i])).alias(name)
            for i, name in enumerate(feature_cols)
        ),
        lit(minority_label).alias(label),
    )
    return original.unionByName(synthetic)
