"""Test monthly model releases, prediction lineage and score explanations."""

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import product

import numpy as np
import pytest

from claimsift.functions.features import FEATURES
from claimsift.model import releases
from claimsift.model.explanations import compute_feature_contributions
from claimsift.model.forest import ForestSettings
from claimsift.model.registry import SavedModel
from claimsift.model.training import BalancingStrategy, TrainingConfig
from claimsift.queries import learning
from claimsift.schemas import LABEL
from claimsift.sources.catalog import read_table
from tests.support import assert_same_rows, claim, pairwise_auc, records, table

SMALL_RECIPE = TrainingConfig(ForestSettings(3), BalancingStrategy.CLASS_WEIGHTS)
MICROSECOND = timedelta(microseconds=1)
APRIL, MAY, JUNE = (
    datetime(2025, month, 1, 8, tzinfo=timezone.utc) for month in (4, 5, 6)
)


def before(run_time, count):
    """Return claims processed a week before `run_time`, with every tenth labelled as fraud."""
    overrides = {
        "patient_age": 40,
        "processing_timestamp": run_time - timedelta(days=7),
    }
    return [claim(**overrides, **{LABEL: int(i % 10 == 0)}) for i in range(count)]


def test_training_and_scoring_are_point_in_time_correct(spark, tmp_path):
    timestamps = {
        "at": APRIL,
        "after": APRIL + MICROSECOND,
        "last": JUNE,
        "next": JUNE + MICROSECOND,
        "never": None,
    }
    boundary_claims = [
        claim(claim_id, processing_timestamp=ts) for claim_id, ts in timestamps.items()
    ]
    claims_df = table(
        spark,
        before(APRIL, 1000) + before(MAY, 500) + before(JUNE, 1000) + boundary_claims,
    )
    registry = SavedModel(spark, str(tmp_path))
    run_times = releases.get_monthly_run_times(claims_df, JUNE)
    assert (
        releases.score_point_in_time(claims_df, registry)
        .where("fraud_score IS NOT NULL")
        .isEmpty()
    )

    for _ in range(2):
        report_df = releases.release(claims_df, registry, run_times, SMALL_RECIPE).drop(
            "roc_auc"
        )
        assert sorted(report_df.collect()) == [
            (APRIL.date(), True, 1, 1000, 200, 20, False),
            (MAY.date(), False, None, None, None, None, False),
            (JUNE.date(), True, 2, 2500, 500, 50, True),
        ]
    with pytest.raises(ValueError, match="release from after"):
        releases.release(claims_df, registry, [APRIL + MICROSECOND], SMALL_RECIPE)

    scored_df = releases.score_point_in_time(table(spark, boundary_claims), registry)
    assert sorted(
        scored_df.select("claim_id", "model_version", "training_date").collect()
    ) == [
        ("after", 1, APRIL.date()),
        ("at", None, None),
        ("last", 1, APRIL.date()),
        ("never", None, None),
        ("next", 2, JUNE.date()),
    ]


def test_released_models_meet_out_of_time_auc_threshold(spark, sample_dir):
    predictions_df = learning.prediction_lineage(spark, sample_dir)
    history_df = read_table(spark, sample_dir, "warehouse_claims")
    assert_same_rows(predictions_df.select("claim_id"), history_df.select("claim_id"))
    assert (
        pairwise_auc(
            *zip(*predictions_df.select("label", "fraud_score").dropna().collect())
        )
        > 0.75
    )


def test_contributions_sum_to_score_delta_and_have_expected_sign(spark, sample_dir):
    rows = records(learning.explain_fraud_scores(spark, sample_dir))
    assert (
        len(rows)
        == len(FEATURES) * read_table(spark, sample_dir, "store_claims").count()
    )
    totals = defaultdict(float)
    for row in rows:
        delta = row["fraud_score"] - row["baseline_score"]
        totals[row["claim_id"], delta] += row["contribution"]
        assert row["feature_value"] != row["baseline_value"] or row["contribution"] == 0
    assert all(
        total == pytest.approx(delta, abs=1e-9) for (_, delta), total in totals.items()
    )
    for feature, threshold in (("claim_amount", 5000), ("days_to_submission", 60)):
        above_threshold = [
            x
            for x in rows
            if x["feature"] == feature and x["feature_value"] > threshold
        ]
        assert np.mean([row["contribution"] for row in above_threshold]) > 0


def test_contributions_match_shapley_values_with_infeasible_coalitions(
    spark, saved_model
):
    model = saved_model.load()
    # The claim is denied and the baseline is paid, so some coalitions set both status flags.
    claim_values = (9000.0, 3, 70, 1, 0, 1, 0)
    baseline = (300.0, 45, 10, 0, 1, 0, 0.5)
    leaves = model.nodes.where("split_feature IS NULL").toPandas()
    min_bins, max_bins = (
        np.transpose(np.unravel_index(leaves[bound_col], model.grid.shape))
        for bound_col in ("first_cell", "last_cell")
    )
    expected = np.zeros(len(FEATURES))
    for coalition in product((False, True), repeat=len(FEATURES)):
        values = zip(FEATURES, np.where(coalition, claim_values, baseline))
        bins = [
            np.searchsorted(model.grid.borders[name], value) for name, value in values
        ]
        score = leaves["fraud_share"][
            ((min_bins <= bins) & (bins <= max_bins)).all(axis=1)
        ].mean()
        for feature_index, is_member in enumerate(coalition):
            num_others = sum(coalition) - is_member
            num_permutations = math.factorial(num_others) * math.factorial(
                len(FEATURES) - 1 - num_others
            )
            expected[feature_index] += (
                (score if is_member else -score) * num_permutations / math.factorial(7)
            )

    df = spark.createDataFrame([("C1", *claim_values)], ["claim_id", *FEATURES])
    contributions_df = compute_feature_contributions(
        df, model, dict(zip(FEATURES, baseline))
    )
    actual = dict(contributions_df.select("feature", "contribution").collect())
    assert actual == pytest.approx(dict(zip(FEATURES, expected)), abs=1e-9)
