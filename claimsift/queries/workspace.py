"""Query working data, stored in the shared directory as the data directory is read-only to them."""

from pyspark.sql import SparkSession

from claimsift.jobs.store import import_store, import_table
from claimsift.jobs.training import train
from claimsift.model.registry import SavedModel
from claimsift.sources.catalog import table_path
from claimsift.sources.files import Location
from claimsift.sources.scratch import application_folder, new_folder


def copy_store(spark: SparkSession, data_dir: str) -> str:
    """Copy the operational store from ``data_dir`` and return the new path."""
    target_path = new_folder(spark, "store")
    import_store(spark, data_dir, target_path)
    return target_path


def copy_table(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Copy the alerts, providers or patients table from ``data_dir`` and return the new path."""
    target_path = new_folder(spark, table_name)
    import_table(spark, table_name, table_path(data_dir, table_name), target_path)
    return target_path


def model_folder(spark: SparkSession, data_dir: str) -> str:
    """Return this application's model directory, keyed by the claims table's fingerprint."""
    claims_location = Location(spark, table_path(data_dir, "warehouse_claims"))
    return f"{application_folder(spark)}/models-{claims_location.fingerprint()}"


def get_or_train_model(spark: SparkSession, data_dir: str) -> SavedModel:
    """Return the saved model for ``data_dir``, running the training job first if none exists."""
    model = SavedModel(spark, model_folder(spark, data_dir))
    if not model.exists():
        train(
            spark, table_path(data_dir, "warehouse_claims"), model.model_dir, model.name
        )
    return model
