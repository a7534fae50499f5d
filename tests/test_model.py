"""Test model training, persistence, scoring and retraining."""

import json
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from claimsift.functions.features import FEATURES
from claimsift.jobs.scoring import score_claim, score_history
from claimsift.jobs.training import retrain, train
from claimsift.model import training
from claimsift.model.comparison import compare_model_versions
from claimsift.model.forest import ForestSettings, ModelRelease
from claimsift.model.registry import SavedModel, UnusableModelError
from claimsift.model.training import BalancingStrategy, TrainingConfig
from claimsift.model.trees import TreeLimits
from claimsift.queries import learning, streams
from claimsift.queries.workspace import get_or_train_model
from claimsift.schemas import LABEL
from claimsift.sources.catalog import read_table, table_path
from tests.support import (
    NOW,
    assert_same_rows,
    claim,
    collect_column,
    only,
    pairwise_auc,
    records,
    table,
    write_parquet,
)

SMALL_RECIPE = TrainingConfig(
    ForestSettings(3, TreeLimits(max_depth=3)), BalancingStrategy.CLASS_WEIGHTS
)


def history(count, fraud_count, days_ago=0, amount=100.0):
    """Build claims with identical features and timestamps; the first `fraud_count` are fraud."""
    processed_at = NOW - timedelta(days=days_ago)
    fields = {
        "patient_age": 40,
        "claim_amount": amount,
        "processing_timestamp": processed_at,
    }
    return [
        claim(f"C{n}", **fields, **{LABEL: int(n < fraud_count)}) for n in range(count)
    ]


def assert_predictions_match_scores(rows):
    for row in rows:
        score = row["fraud_score"]
        level = ["LOW", "MEDIUM", "HIGH", "CRITICAL"][
            sum(score >= cutoff for cutoff in (0.3, 0.5, 0.8))
        ]
        assert 0 <= score <= 1
        assert (row["is_fraud"], row["risk_level"]) == (score > 0.5, level)


def test_training_report_matches_saved_model_on_holdout_set(spark, sample_dir):
    class_counts = Counter(
        collect_column(learning.training_features(spark, sample_dir), "is_fraud")
    )
    report = records(learning.train_fraud_model(spark, sample_dir).orderBy("threshold"))
    # This trains a second time, so matching results also show that training is deterministic.
    holdout = records(learning.validate_saved_model(spark, sample_dir))
    labels = np.array([row["is_fraud"] for row in holdout])
    scores = np.array([row["loaded_score"] for row in holdout])
    assert [row["trained_score"] for row in holdout] == list(scores)
    assert [row["predicted_fraud"] for row in holdout] == list(scores > 0.5)
    assert Counter(labels) == {
        label: round(size / 5) for label, size in class_counts.items()
    }

    auc = pairwise_auc(labels, scores)
    assert auc >= 0.8
    flags_by_threshold = {0.3: scores >= 0.3, 0.5: scores > 0.5}
    for report_row, (threshold, flagged) in zip(
        report, flags_by_threshold.items(), strict=True
    ):
        confusion_matrix = Counter(zip(labels, flagged))
        assert report_row == {
            "threshold": threshold,
            "train_rows": class_counts.total() - len(labels),
            "balanced_rows": 2 * (class_counts[0] - sum(labels == 0)),
            "test_rows": len(labels),
            "test_fraud": sum(labels),
            "tp": confusion_matrix[1, True],
            "fp": confusion_matrix[0, True],
            "fn": confusion_matrix[1, False],
            "tn": confusion_matrix[0, False],
            "fraud_precision": pytest.approx(labels[flagged].mean()),
            "fraud_recall": pytest.approx(flagged[labels == 1].mean()),
            "roc_auc": pytest.approx(auc),
        }
    expected = {
        "roc_auc": pytest.approx(auc),
        "test_size": len(labels),
        "optimal_threshold": 0.3,
    }
    metrics = get_or_train_model(spark, sample_dir).metrics()
    assert {name: metrics[name] for name in expected} == expected
    assert metrics["recipe"]["trees"] == 200 and metrics["trained_at"]


def test_sample_rows_limits_training_data(spark, sample_dir, tmp_path):
    claims = table_path(sample_dir, "warehouse_claims")
    for row in records(
        train(spark, claims, str(tmp_path), version="v1", sample_rows=1_000)
    ):
        assert row["train_rows"] + row["test_rows"] == 1_000


def test_feature_importances(spark, sample_dir):
    ranking = records(
        learning.feature_importances(spark, sample_dir).orderBy("row_rank")
    )
    importances = [row["importance"] for row in ranking]
    assert sorted(row["feature"] for row in ranking) == sorted(FEATURES)
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    assert {row["feature"] for row in ranking[:2]} == {
        "claim_amount",
        "days_to_submission",
    }


def test_constant_features_have_zero_importance(spark, tmp_path):
    claims = table(spark, history(50, 0) + history(10, 10, amount=9000.0))
    config = TrainingConfig(
        ForestSettings(16, TreeLimits(max_depth=3, min_leaf_rows=1))
    )
    run = training.train(claims, SavedModel(spark, str(tmp_path)), config)
    assert run.model.importances == {**dict.fromkeys(FEATURES, 0), "claim_amount": 1}
    assert run.roc_auc == 1


def test_learns_from_heavily_duplicated_feature_rows(spark, tmp_path):
    claims = table(spark, history(500, 0) + history(100, 100, amount=9000.0))
    run = training.train(claims, SavedModel(spark, str(tmp_path)))
    assert set(run.evaluation().select("fp", "fn", "roc_auc").collect()) == {(0, 0, 1)}


def test_training_without_fraud_yields_zero_scores(spark, tmp_path):
    run = training.train(
        table(spark, history(20, 0)), SavedModel(spark, str(tmp_path)), SMALL_RECIPE
    )
    assert run.roc_auc is None
    assert set(collect_column(run.model.cell_scores, "fraud_score")) == {0}


def test_training_without_usable_claims_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="No claim"):
        training.train(
            table(spark, [claim()]), SavedModel(spark, str(tmp_path)), SMALL_RECIPE
        )


def test_model_versions_share_holdout_set_and_are_saved_separately(
    spark, sample_dir, tmp_path
):
    claims = read_table(spark, sample_dir, "warehouse_claims")
    report = records(compare_model_versions(claims, str(tmp_path)))
    assert [row["model_version"] for row in report] == ["v1", "v2", "v3"]
    assert len({(row["test_rows"], row["test_fraud"]) for row in report}) == 1
    for row in report:
        assert row["roc_auc"] >= 0.8 and row["recall_at_30"] >= row["recall_at_50"]
        assert row["is_best"] == (
            row["roc_auc"] == max(other["roc_auc"] for other in report)
        )
        saved = SavedModel(spark, str(tmp_path), row["model_version"])
        assert saved.metrics()["roc_auc"] == row["roc_auc"]
    assert report[0]["recall_at_50"] < min(row["recall_at_50"] for row in report[1:])


def test_save_replaces_model_and_validate_detects_corruption(spark, tmp_path):
    saved = SavedModel(spark, str(tmp_path), "nightly")
    with pytest.raises(UnusableModelError, match="no model nightly"):
        saved.validate()
    for count in (20, 40):
        training.train(table(spark, history(count, 10)), saved, SMALL_RECIPE)
        saved.validate()
        assert saved.metrics()["test_size"] == count / 5

    model_path = Path(str(saved.location()))
    (model_path / "model.json").write_text("{")
    with pytest.raises(UnusableModelError, match="cannot be loaded"):
        saved.validate()
    for file in filter(Path.is_file, model_path.rglob("*")):
        file.write_text("")
    with pytest.raises(UnusableModelError, match="less than 1024 bytes"):
        saved.validate()


def test_corrupt_model_is_not_promoted(spark, tmp_path):
    saved = SavedModel(spark, str(tmp_path))
    run = training.train(table(spark, history(20, 10)), saved, SMALL_RECIPE, NOW)
    corrupt_model = replace(run.model, cell_scores=run.model.cell_scores.limit(1))
    with pytest.raises(UnusableModelError, match="lacks a probability"):
        saved.save(corrupt_model, {}, NOW + timedelta(days=1))
    assert saved.releases() == [saved.validate().release] == [ModelRelease(1, NOW)]
    with pytest.raises(UnusableModelError, match="version 2"):
        saved.load(2)


def test_fraud_score_increases_with_claim_risk(spark, saved_model):
    def score(amount, age, days, place):
        fields = {
            "claim_amount": amount,
            "patient_age": age,
            "days_to_submission": days,
        }
        body = json.dumps({**fields, "place_of_service": place})
        return only(score_claim(spark, body, saved_model.model_dir))["fraud_score"]

    assert (
        score(120, 40, 4, "Office")
        < score(6500, 40, 20, "Office")
        < score(14000, 1, 80, "ER")
    )


@pytest.mark.parametrize(
    ("recent", "outcome", "reason", "gate_message"),
    [
        (history(99, 99, amount=900.0), "skipped", None, None),
        (history(1000, 99), "skipped", None, None),
        (history(1000, 100), "retrained", "100 new fraud cases", None),
        (history(1000, 50, amount=900.0), "retrained", "Data drift detected", None),
        (
            history(999, 100),
            "gate_failed",
            "100 new fraud cases",
            "Not enough data to retrain. Need 1000+, have 999",
        ),
        (
            history(1000, 49, amount=900.0),
            "gate_failed",
            "Data drift detected",
            "Not enough fraud examples. Need 50+, have 49",
        ),
    ],
)
def test_retraining(spark, tmp_path, recent, outcome, reason, gate_message):
    saved = SavedModel(spark, str(tmp_path))
    claims = write_parquet(
        tmp_path / "claims.parquet", history(100, 5, days_ago=45) + recent
    )
    result = only(retrain(spark, claims, saved.model_dir, NOW))
    assert (result["outcome"], result["reason"]) == (outcome, reason)
    assert result["gate_message"] == gate_message
    retrained = outcome == "retrained"
    assert saved.exists() == retrained
    details = result["training_rows"], result["model_valid"]
    assert details == ((1100, True) if retrained else (None, None))


def test_every_scoring_request_gets_a_response(spark, sample_dir, saved_model):
    responses = learning.score_claim_requests(spark, sample_dir)
    features = learning.scoring_request_features(spark, sample_dir)
    keys = ["request_id", "claim_index", "ok", "claim_id"]
    scored = saved_model.load().score(features)
    expected = scored.withColumn("fraud_score", when(col("ok"), col("fraud_score")))
    assert_same_rows(
        responses.select(*keys, "fraud_score"), expected.select(*keys, "fraud_score")
    )
    assert_predictions_match_scores(records(responses.filter("ok")))
    assert all(bool(row["error"]) != row["ok"] for row in records(responses))
    assert (
        responses.filter("NOT ok")
        .select("is_fraud", "risk_level")
        .dropna("all")
        .isEmpty()
    )


def test_scores_historical_claims(spark, sample_dir):
    predictions = records(learning.score_warehouse_claims(spark, sample_dir))
    assert len(predictions) == read_table(spark, sample_dir, "warehouse_claims").count()
    assert_predictions_match_scores(predictions)
    assert (
        pairwise_auc(*zip(*((row["label"], row["fraud_score"]) for row in predictions)))
        >= 0.8
    )


def test_null_numeric_features_default_to_zero_and_rerun_overwrites_scores(
    spark, tmp_path, saved_model
):
    rows = [claim(), claim(patient_age=0, days_to_submission=0, **{LABEL: 1})]
    claims = write_parquet(tmp_path / "claims.parquet", rows)
    for _ in range(2):
        first, second = records(
            score_history(spark, claims, str(tmp_path), saved_model.model_dir)
        )
        assert first["fraud_score"] == second["fraud_score"]
        assert first["model_name"] == saved_model.name
        assert first["model_version"] == saved_model.releases()[-1].version


def test_model_generalizes_to_incoming_claims(spark, sample_dir):
    predictions = records(streams.score_claims_stream(spark, sample_dir))
    assert len(predictions) == read_table(spark, sample_dir, "incoming_claims").count()
    assert_predictions_match_scores(predictions)
    assert (
        pairwise_auc(*zip(*((row["label"], row["fraud_score"]) for row in predictions)))
        >= 0.75
    )


def test_stream_alerts_only_above_fraud_threshold(spark, sample_dir):
    predictions = records(streams.claims_to_alerts_stream(spark, sample_dir))
    assert {
        (row["fraud_score"] > 0.5, len(row["alert_id"] or "")) for row in predictions
    } == {
        (True, 36),
        (False, 0),
    }


def test_ab_trial_splits_claims_between_model_and_rules(spark, sample_dir):
    rows = records(learning.model_vs_rules_trial(spark, sample_dir))
    arms = {row["claim_id"]: row["arm"] for row in rows}
    model_arm_ids = {claim_id for claim_id, arm in arms.items() if arm == "model"}
    assert len(model_arm_ids) / len(arms) == pytest.approx(
        0.2, abs=2 / len(arms) ** 0.5
    )
    for row in rows:
        assert row["arm"] == arms[row["claim_id"]]
        if row["arm"] == "model":
            assert row["flagged"] == (row["model_score"] >= 0.3)
        else:
            assert (row["model_score"], row["flagged"]) == (
                None,
                row["rule_score"] > 0.5,
            )

    expanded_trial = learning.model_vs_rules_trial(spark, sample_dir, model_share=0.5)
    assert model_arm_ids < set(
        collect_column(expanded_trial.filter("arm = 'model'"), "claim_id")
    )

    for report_row in records(learning.trial_arm_report(spark, sample_dir)):
        arm_rows = [row for row in rows if row["arm"] == report_row["arm"]]
        assert report_row["claim_count"] == len(arm_rows)
        assert report_row["precision_score"] == np.mean(
            [r["is_fraud"] for r in arm_rows if r["flagged"]]
        )
        assert report_row["recall_score"] == np.mean(
            [row["flagged"] for row in arm_rows if row["is_fraud"]]
        )
