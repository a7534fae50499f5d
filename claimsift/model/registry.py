"""Model registry for saving and loading versioned models by name."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from claimsift.functions.clock import as_utc
from claimsift.model.forest import (
    CELL_SCORES_SCHEMA,
    NODES_SCHEMA,
    SCORE_COLUMN,
    FraudModel,
    ModelRelease,
)
from claimsift.model.grid import FeatureGrid
from claimsift.session import run_concurrently
from claimsift.sources.files import Location
from claimsift.sources.versions import VersionedFolder

DEFAULT_MODEL_NAME = "fraud-forest"
MIN_MODEL_BYTES = 1024


class UnusableModelError(RuntimeError):
    """Raised when a saved model is missing or corrupt."""


@dataclass(frozen=True)
class SavedModel:
    """A named, versioned model in a model directory.

    Saving writes a new version and validates it before promoting it to current, so scoring never
    loads a corrupt model and a failed save leaves the previous version in place. Earlier versions
    can still be loaded by number; omitting the version selects the current one.
    """

    spark: SparkSession
    model_dir: str
    name: str = DEFAULT_MODEL_NAME

    @property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.model_dir}/{self.name}")

    def exists(self) -> bool:
        """Return whether a model has been saved under this name."""
        return bool(self._versions.current())

    def location(self, version: int | None = None) -> Location:
        """Return the directory of a model version."""
        versions = self._versions
        resolved_version = (
            max(versions.current(), default=0) if version is None else version
        )
        if not versions.is_finished(resolved_version):
            display_name = (
                self.name if version is None else f"{self.name} of version {version}"
            )
            raise UnusableModelError(
                f"There is no model {display_name} in {self.model_dir}"
            )
        return Location(self.spark, versions.folder("model", resolved_version))

    def save(
        self, model: FraudModel, metrics: Mapping[str, Any], trained_at: datetime
    ) -> None:
        """Save the trees, the score table and the metrics as the next version."""
        metadata = {"borders": model.grid.borders, "importances": model.importances}
        versions = self._versions
        with versions.new_version(in_place_of=versions.current()) as version:
            version_dir = Location(self.spark, versions.folder("model", version))
            lineage = {
                "model_version": version,
                "trained_at": as_utc(trained_at).isoformat(),
            }
            metrics_json = json.dumps({**lineage, **metrics}, indent=2)
            write_jobs = [
                partial(
                    (version_dir / "model.json").create_with,
                    json.dumps(metadata, indent=2),
                ),
                partial((version_dir / "metrics.json").create_with, metrics_json),
                partial(model.nodes.write.parquet, f"{version_dir}/nodes"),
                partial(model.cell_scores.write.parquet, f"{version_dir}/cell_scores"),
            ]
            run_concurrently(self.spark, write_jobs)
            self._validated(version_dir)

    def load(self, version: int | None = None) -> FraudModel:
        """Load a model using only its saved artifacts."""
        return self._loaded(self.location(version))

    def metrics(self, version: int | None = None) -> dict[str, Any]:
        """Return a model's training timestamp, training config and test set metrics."""
        return json.loads((self.location(version) / "metrics.json").read_text())

    def releases(self) -> list[ModelRelease]:
        """Return every version that has been promoted to current, oldest first."""
        return [
            _read_release(self.location(version))
            for version in sorted(self._versions.history())
        ]

    def validate(self) -> FraudModel:
        """Load the model, raising unless it meets the minimum size and can score any claim."""
        return self._validated(self.location())

    def _loaded(self, version_dir: Location) -> FraudModel:
        metadata = json.loads((version_dir / "model.json").read_text())
        return FraudModel(
            FeatureGrid(metadata["borders"]),
            self.spark.read.schema(NODES_SCHEMA).parquet(f"{version_dir}/nodes"),
            self.spark.read.schema(CELL_SCORES_SCHEMA).parquet(
                f"{version_dir}/cell_scores"
            ),
            metadata["importances"],
            _read_release(version_dir),
        )

    def _validated(self, version_dir: Location) -> FraudModel:
        if not version_dir.exists() or version_dir.size() < MIN_MODEL_BYTES:
            raise UnusableModelError(
                f"{version_dir} holds less than {MIN_MODEL_BYTES} bytes"
            )
        try:
            model = self._loaded(version_dir)
            scored_cell_count = model.cell_scores.filter(
                col(SCORE_COLUMN).between(0, 1)
            ).count()
        except Exception as error:
            raise UnusableModelError(f"{version_dir} cannot be loaded") from error
        if scored_cell_count != len(model.grid.real_cells()):
            raise UnusableModelError(
                f"{version_dir} lacks a probability for some claims"
            )
        return model


def _read_release(version_dir: Location) -> ModelRelease:
    metrics = json.loads((version_dir / "metrics.json").read_text())
    return ModelRelease(
        metrics["model_version"], datetime.fromisoformat(metrics["trained_at"])
    )
