"""Queries that run each corpus operator with default parameters on a table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from claimsift.llm import quality, repeats, sharding, simhash, vector_search, wrappers
from claimsift.llm.corpus import (
    load_default_tokenizer,
    fit_language_mixture,
    configure_session,
    read_table,
)
from claimsift.llm.documents import text_or_empty, split_words
from claimsift.llm.plumbing import array_sum, with_columns_evaluated_once
from claimsift.sources.scratch import new_folder

NUM_SHARDS = 24
NUM_NEIGHBOURS = 10
# Vectors whose id is a multiple of this are used as search queries.
QUERY_STRIDE = 100

# Equivalent DuckDB SQL for two of the queries, over views named after the tables.
TOP_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= {NUM_NEIGHBOURS}
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50
                   THEN md5(string_agg(word, ' ') OVER ahead) END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posterior, and its sampling rate and copies for the target weights."""
    documents = read_table(spark, data_dir, "documents")
    return fit_language_mixture(
        documents, read_table(spark, data_dir, "labels")
    ).plan.drop("text_key")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, language reference distances and verdict."""
    documents = read_table(spark, data_dir, "documents")
    return quality.assess_quality(documents, quality.fit_language_references(documents))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbours by integer inner product for every hundredth embedding."""
    configure_session(spark)
    vectors = vector_search.quantize_embeddings(
        read_table(spark, data_dir, "embeddings")
    )
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return vector_search.build_index(vectors).search(queries, NUM_NEIGHBOURS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    configure_session(spark)
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    configure_session(spark)
    tokenizer = load_default_tokenizer(spark)
    encoded = tokenizer.encode(read_table(spark, data_dir, "documents"))
    with_digest = encoded.withColumn("ids_sha256", sha2("packed", 256)).drop("packed")
    return (
        tokenizer.decode(with_digest)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, excluding site boilerplate, comments and ads."""
    configure_session(spark)
    pages = read_table(spark, data_dir, "pages")
    return wrappers.extract_text(pages, wrappers.induce_wrappers(pages))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-balanced shards and return a manifest of the written records."""
    documents = read_table(spark, data_dir, "documents")
    return sharding.write_shards(
        documents, new_folder(spark, "shards"), NUM_SHARDS
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and duplicate word counts, and a digest of the remaining words."""
    configure_session(spark)
    deduplicated = repeats.find_and_remove_repeats(
        read_table(spark, data_dir, "documents")
    )
    n_removed = array_sum(
        transform("repeats", lambda span: span.end - span.start), "long"
    )
    return with_columns_evaluated_once(
        deduplicated, kept=split_words(text_or_empty())
    ).select(
        "doc_id",
        (size("kept") + n_removed).alias("n_words"),
        n_removed.alias("n_removed"),
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )
