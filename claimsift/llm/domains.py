"""A naive Bayes classifier that gives each document a soft membership in labelled domains."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    map_from_entries,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

from claimsift.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    text_or_empty,
    split_words,
)
from claimsift.llm.plumbing import (
    array_sum,
    with_columns_evaluated_once,
    constant,
    bind_once,
)

_NUM_BUCKETS = 2**14
_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model holding the log probability of each word hash bucket per domain.

    Scoring a whole document would saturate the posteriors at 0 or 1. Each passage of
    ``passage_words`` words is therefore classified independently, so a document that is one-third
    German gets a German posterior of about one third.
    """

    domains: Sequence[str]
    log_probabilities: Sequence[Sequence[float]]
    passage_words: int = 64

    def posteriors(self, documents: DataFrame) -> DataFrame:
        """Return ``n_rows``, ``n_tokens`` and the per-domain ``posterior`` for each document key.

        Tokens are words, and the posterior is the token-weighted mean of the passage posteriors.
        The prior is uniform because label counts are not representative of the corpus, so a
        document with no words gets a uniform posterior.
        """
        passage_array = regexp_extract_all(
            text_or_empty(), lit(rf"(?:\S++\s*+){{1,{self.passage_words}}}"), 0
        )
        # Project the key first; in the same select as the explode it would be recomputed per passage.
        texts = documents.select(*key_columns(), "text")
        passages = texts.select(
            *DOCUMENT_KEY, posexplode_outer(passage_array).alias("at", "text")
        )
        hashed = with_columns_evaluated_once(
            passages, buckets=transform(split_words(text_or_empty()), _hash_bucket)
        )
        scored = with_columns_evaluated_once(
            hashed, posterior=self._posterior(col("buckets"))
        )

        row_count = count_if(coalesce("at", lit(0)) == 0)
        word_count = size("buckets")
        weight = greatest(word_count, lit(1))
        probs = (col("posterior")[k] for k in range(len(self.domains)))
        weighted_means = array(
            *(F.sum(weight * prob) / F.sum(weight) for prob in probs)
        )
        return scored.groupBy(*DOCUMENT_KEY).agg(
            row_count.alias("n_rows"),
            (F.sum(word_count) / row_count).cast("long").alias("n_tokens"),
            weighted_means.cast("array<double>").alias("posterior"),
        )

    def _posterior(self, buckets: Column) -> Column:
        log_likelihoods = transform(
            constant(self.log_probabilities, "array<array<double>>"),
            lambda log_probs: aggregate(
                buckets, lit(0.0), lambda acc, bucket: acc + log_probs[bucket]
            ),
        )
        unnormalized = bind_once(
            log_likelihoods,
            lambda scores: transform(scores, lambda x: exp(x - array_max(scores))),
        )
        return bind_once(
            unnormalized,
            lambda values: transform(values, lambda x: x / array_sum(values)),
        )


def fit_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DomainClassifier:
    """Train a classifier on the text of ``documents`` using ``labels`` (``doc_id``, ``domain``).

    At most ``max_examples`` labels are sampled by hash, and only that sample is broadcast. Labels
    are deduplicated and those containing nulls are dropped. A domain whose documents contain no
    words is omitted, so the classifier may end up with no domains.
    """
    sampled_labels = (
        labels.select("doc_id", col("domain").cast("string"))
        .dropna()
        .distinct()
        .orderBy(xxhash64("doc_id", "domain"))
        .limit(max_examples)
    )
    bucket_counts = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
        .select("domain", explode(split_words(text_or_empty())).alias("word"))
        .groupBy("domain", _hash_bucket("word").alias("bucket"))
        .count()
        .groupBy("domain")
        .agg(map_from_entries(collect_list(struct("bucket", "count"))))
    )
    counts = dict(sorted(bucket_counts.collect()))
    return DomainClassifier(
        list(counts), list(map(_smoothed_log_probabilities, counts.values()))
    )


def _hash_bucket(word: Column | str) -> Column:
    return pmod(F.hash(word), lit(_NUM_BUCKETS))


def _smoothed_log_probabilities(counts: Mapping[int, int]) -> list[float]:
    total = sum(counts.values()) + _SMOOTHING * _NUM_BUCKETS
    return [
        round(math.log((counts.get(bucket, 0) + _SMOOTHING) / total), 3)
        for bucket in range(_NUM_BUCKETS)
    ]
