"""Table readers and shared configuration for the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from claimsift.llm.bpe import Tokenizer, load_tokenizer
from claimsift.llm.domains import fit_classifier
from claimsift.llm.mixing import Mixture, fit_mixture
from claimsift.sources.catalog import table_path
from claimsift.sources.tables import repartition_for_parsing

# The default Arrow batch of 10,000 rows exhausts Python worker memory when rows are documents.
SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

TOKENIZER_FILE = "byte_bpe_50k.json"

# Domain for documents labelled as low quality. It has no target weight, so the mixture excludes it.
JUNK_DOMAIN = "junk"
TARGET_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def configure_session(spark: SparkSession) -> None:
    """Apply ``SPARK_CONF`` to a session. Call this first in jobs that process text in Python."""
    for key, value in SPARK_CONF.items():
        spark.conf.set(key, value)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning it across cores if it is a single small file."""
    path = table_path(data_dir, name)
    return repartition_for_parsing(spark.read.parquet(path), path)


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_tokenizer(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def fit_language_mixture(documents_df: DataFrame, labels_df: DataFrame) -> Mixture:
    """Fit sampling rates that rebalance the documents to ``TARGET_WEIGHTS``.

    ``labels_df`` (``doc_id``, ``quality``) defines the training examples: documents with quality 1
    are labelled with their ``lang``, and those with quality 0 with ``JUNK_DOMAIN``.
    """
    quality_df = labels_df.select("doc_id", "quality").distinct()
    domain = when(col("quality") == 0, JUNK_DOMAIN).when(
        col("quality") == 1, col("lang")
    )
    training_df = documents_df.select("doc_id", "lang").join(quality_df, "doc_id")
    classifier = fit_classifier(
        documents_df, training_df.select("doc_id", domain.alias("domain"))
    )
    return fit_mixture(documents_df, classifier, TARGET_WEIGHTS)
