"""The training job: prepare, split, balance, fit, evaluate and save."""

import logging
from dataclasses import asdict, dataclass, field
from datetime import datetime
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimsift import schemas
from claimsift.functions.aggregates import divide_or_zero
from claimsift.functions.clock import default_to_now
from claimsift.functions.risk import FRAUD_THRESHOLD, REVIEW_THRESHOLD
from claimsift.model import training_set
from claimsift.model.forest import ForestSettings, FraudModel, cell_counts, fit_forest
from claimsift.model.grid import FeatureGrid
from claimsift.model.registry import SavedModel
from claimsift.model.training_set import SEED, TARGET
from claimsift.model.trees import TreeLimits
from claimsift.operators import classification
from claimsift.operators.classification import OUTCOMES
from claimsift.operators.oversampling import class_sizes
from claimsift.operators.ranking import RANK_COL
from claimsift.operators.sampling import draw_fixed_size_samples
from claimsift.schemas import INTEGER, NUMBER, TEXT
from claimsift.session import run_concurrently
from claimsift.sources.tables import materialize_summary, create_dataframe

log = logging.getLogger(__name__)

_REPORT_LOG_FORMAT = (
    "Threshold %(threshold)s, %(class_name)s: precision %(precision_score).4f, "
    "recall %(recall_score).4f, F1 %(f1_score).4f over %(support)d held-out rows"
)


class BalancingStrategy(Enum):
    """Strategy for handling class imbalance."""

    NONE = "none"
    CLASS_WEIGHTS = "class weights"
    SYNTHETIC_ROWS = "synthetic rows"


@dataclass(frozen=True)
class TrainingConfig:
    """Model training configuration. The defaults are the production settings."""

    forest: ForestSettings = field(default_factory=ForestSettings)
    balancing: BalancingStrategy = BalancingStrategy.SYNTHETIC_ROWS


MODEL_VERSIONS = {
    "v1": TrainingConfig(
        ForestSettings(
            100, TreeLimits(max_depth=10, min_leaf_rows=1, min_split_rows=20)
        ),
        BalancingStrategy.NONE,
    ),
    "v2": TrainingConfig(balancing=BalancingStrategy.CLASS_WEIGHTS),
    "v3": TrainingConfig(),
}
PRODUCTION_VERSION = "v3"


@dataclass(frozen=True)
class TrainTestSplit:
    """The imputed training and test sets."""

    train: DataFrame
    test: DataFrame
    row_count: int


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model and its evaluation results on the test set."""

    model: FraudModel
    recipe: TrainingConfig
    data: TrainTestSplit
    balanced_rows: int
    outcomes: DataFrame
    roc_auc: float | None

    def evaluation(self) -> DataFrame:
        """Return dataset sizes and test set metrics, with one row per threshold."""
        tp, fp, fn, tn = map(col, OUTCOMES)
        test_count = tp + fp + fn + tn
        return self.outcomes.select(
            "threshold",
            (self.data.row_count - test_count).alias("train_rows"),
            lit(self.balanced_rows).cast("bigint").alias("balanced_rows"),
            test_count.alias("test_rows"),
            (tp + fn).alias("test_fraud"),
            *OUTCOMES,
            divide_or_zero(tp, tp + fp).alias("fraud_precision"),
            divide_or_zero(tp, tp + fn).alias("fraud_recall"),
            lit(self.roc_auc).cast("double").alias("roc_auc"),
        )

    def save(self, saved_model: SavedModel, trained_at: datetime) -> None:
        """Save the model with its config and metrics as the current version of ``saved_model``."""
        summary = self.evaluation().first()
        metrics = {
            "roc_auc": self.roc_auc,
            "training_rows": self.data.row_count,
            "test_size": summary.test_rows,
            "test_fraud": summary.test_fraud,
            "optimal_threshold": REVIEW_THRESHOLD.value,
            "recipe": {
                **asdict(self.recipe.forest),
                "balancing": self.recipe.balancing.value,
            },
        }
        saved_model.save(self.model, metrics, trained_at)


def train(
    claims: DataFrame,
    saved_model: SavedModel,
    config: TrainingConfig = TrainingConfig(),
    now: datetime | None = None,
) -> TrainingRun:
    """Train a model on all valid labelled claims and save it with its metrics."""
    return train_and_save(prepare_training_data(claims), saved_model, config, now)


def prepare_training_data(
    claims: DataFrame, sample_size: int | None = None
) -> TrainTestSplit:
    """Build imputed training and test sets from all valid labelled claims, or a sample of them."""
    df = training_set.training_rows(claims)
    if sample_size is not None:
        df = draw_fixed_size_samples(df, [sample_size], SEED).select(*df.columns)
    steps = training_set.missing_counts, training_set.fill_values, training_set.split
    (row_count, nulls_before), medians, split_df = run_concurrently(
        claims.sparkSession, [partial(step, df) for step in steps]
    )
    if not row_count:
        raise ValueError(
            "No claim has a label of 0 or 1, an amount and an age to train on"
        )
    _, nulls_after = training_set.missing_counts(
        training_set.impute_missing(split_df, medians)
    )
    log.info("%d training rows; gaps are filled with %s", row_count, medians)
    log.info("Missing values before filling: %s, after: %s", nulls_before, nulls_after)
    train_df, test_df = (
        training_set.impute_missing(
            split_df.filter(col("split_name") == split_name), medians
        )
        for split_name in ("train", "test")
    )
    return TrainTestSplit(train_df, test_df, row_count)


def train_and_save(
    data: TrainTestSplit,
    saved_model: SavedModel,
    config: TrainingConfig,
    now: datetime | None = None,
) -> TrainingRun:
    """Fit a model on a train/test split and save it with ``now`` as its training timestamp."""
    run = fit(data, config)
    run.save(saved_model, default_to_now(now))
    return run


def fit(data: TrainTestSplit, config: TrainingConfig) -> TrainingRun:
    """Fit a model on the training set and evaluate it on the test set."""
    model, balanced_count = _fit_balanced_forest(data.train, config)

    scored_df = model.score(data.test, "score").withColumnRenamed(TARGET, "label")
    metric_jobs = [
        lambda: materialize_summary(classification.count_outcomes(scored_df)),
        lambda: classification.roc_auc(scored_df).first(),
    ]
    confusion_df, auc_row = run_concurrently(scored_df.sparkSession, metric_jobs)
    for row in classification.classification_report(confusion_df).collect():
        log.info(_REPORT_LOG_FORMAT, row.asDict())
    log.info("ROC AUC: %s", auc_row.roc_auc)
    log.info(
        "Feature importances: %s",
        {n: round(v, 4) for n, v in model.importances.items()},
    )
    return TrainingRun(
        model, config, data, balanced_count, confusion_df, auc_row.roc_auc
    )


def _fit_balanced_forest(
    train_df: DataFrame, config: TrainingConfig
) -> tuple[FraudModel, int]:
    """Balance the classes and fit the forest. Return the model and the row count after balancing."""

    def oversample_if_enabled() -> DataFrame:
        if config.balancing is BalancingStrategy.SYNTHETIC_ROWS:
            return training_set.balance_classes(train_df, config.forest.seed)
        return train_df

    preprocessing_jobs = [
        partial(FeatureGrid.fit, train_df, config.forest.max_bins),
        oversample_if_enabled,
        partial(class_sizes, train_df, TARGET),
    ]
    grid, balanced_df, sizes_before = run_concurrently(
        train_df.sparkSession, preprocessing_jobs
    )
    counts_df = cell_counts(balanced_df, grid)
    counts_by_label = dict(counts_df.groupBy("label").sum("rows").collect())
    sizes_after = counts_by_label.get(0, 0), counts_by_label.get(1, 0)

    class_weights = (1.0, 1.0)
    if config.balancing is BalancingStrategy.CLASS_WEIGHTS:
        class_weights = tuple(
            sum(sizes_after) / (2 * max(size, 1)) for size in sizes_after
        )
    log.info(
        "Other and fraud rows: %s, balanced: %s, weighted by %s",
        sizes_before,
        sizes_after,
        class_weights,
    )
    return fit_forest(counts_df, grid, config.forest, class_weights), sum(sizes_after)


def rank_feature_importances(model: FraudModel) -> DataFrame:
    """Rank the features by their normalized decrease in Gini impurity."""
    ranking = sorted(model.importances.items(), key=lambda item: (-item[1], item[0]))
    schema = schemas.columns(feature=TEXT, importance=NUMBER, **{RANK_COL: INTEGER})
    records = (
        dict(zip(schema.names, (*item, rank))) for rank, item in enumerate(ranking, 1)
    )
    return create_dataframe(model.cell_scores.sparkSession, records, schema)


def compare_reloaded_scores(run: TrainingRun, saved_model: SavedModel) -> DataFrame:
    """Score the test set with both the fitted model and the model reloaded from storage."""
    scored_df = saved_model.validate().score(
        run.model.score(run.data.test, "trained_score"), "loaded_score"
    )
    prediction = FRAUD_THRESHOLD.passed_by(col("loaded_score")).alias("predicted_fraud")
    return scored_df.select(
        "claim_id", TARGET, "trained_score", "loaded_score", prediction
    )
