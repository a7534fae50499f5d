"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns, regardless of name, and every stage returns an empty
DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from claimsift.llm import quality, repeats, simhash
from claimsift.llm.corpus import (
    load_default_tokenizer,
    fit_language_mixture,
    configure_session,
    read_table,
)
from claimsift.llm.plumbing import stored
from claimsift.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or an outlier for every language.

    Null ids, null languages and duplicate rows do not cause a document to be dropped.
    """
    return quality.filter_by_quality(docs, quality.fit_language_references(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash near-duplicate cluster.

    Identical rows are deduplicated too, and all documents without words form a single cluster.
    """
    configure_session(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that also occur under a smaller id, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Rows with a null id or text pass through.
    """
    configure_session(spark)
    deduplicated = repeats.deduplicate_passages(docs, min_words=50)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each domain has its target share of tokens.

    Domains are fitted on the documents covered by the ``labels`` table; if there are none, every
    row is kept once. Rows without words are always kept once. Copies retain their ``doc_id``.
    """
    return fit_language_mixture(docs, read_table(spark, sf_dir, "labels")).apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row. Null text has no tokens."""
    configure_session(spark)
    return load_default_tokenizer(spark).encode(docs).drop("packed")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("mixing", mix_domains),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``, writing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
