"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, to_json

from claimsift.llm.batches import flat_map
from claimsift.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    wrap_with_document_key,
    text_or_empty,
)
from claimsift.llm.hamming import FINGERPRINT_BITS, find_spanning_edges
from claimsift.llm.plumbing import stored
from claimsift.operators.components import connected_components
from claimsift.operators.joins import join_lookup

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the document key and SimHash ``fingerprint`` of each row.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles, after ASCII
    lowercasing. A text shorter than ``shingle_words`` is one shingle; one with no words gives 0.
    """
    texts = documents.select(*key_columns(), text_or_empty().cast("binary"))
    schema = "doc_id long, text_key long, fingerprint long"
    return flat_map(texts, partial(_compute_simhash, shingle_words), schema)


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's document key, ``fingerprint``, ``component_id`` and ``is_first`` flag.

    Fingerprints within ``max_distance`` bits are linked, and each connected component is identified
    by its smallest ``doc_id``. Fingerprints are deduplicated before the search.

    Null and blank texts all have fingerprint 0, so they form one group. Rows with a null id are
    linked like any other but sort last, so ``component_id`` is null only if no member has an id.
    Rows that share an id are distinguished by their text. Duplicate rows are preserved, empty
    input returns an empty result, and other columns are ignored.
    """
    fingerprints = stored(compute_fingerprints(documents, shingle_words))
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), *DOCUMENT_KEY)
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    members = stored(
        components.toDF("fingerprint", "component").join(
            distinct_fingerprints, "fingerprint"
        )
    )
    component_representatives = members.groupBy("component").agg(
        F.min("first").alias("first_linked")
    )
    member_representatives = join_lookup(
        members, component_representatives, ["component"]
    ).select("fingerprint", "first_linked")
    representatives = distinct_fingerprints.join(
        member_representatives, "fingerprint", "left"
    ).select("fingerprint", coalesce("first_linked", "first").alias("first"))
    return join_lookup(fingerprints, representatives, ["fingerprint"]).select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with columns unchanged.

    The row with the smallest id is kept. Ties are broken by row content.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    join_key = (
        struct(*DOCUMENT_KEY).cast("struct<doc_id: long, text_key: long>").alias("key")
    )
    tie_breaker = to_json(col("row").dropFields("text"))
    # Partial aggregation drops duplicates before the shuffle. Matching key types let the join reuse it.
    deduplicated = (
        wrap_with_document_key(documents)
        .groupBy(join_key)
        .agg(min_by("row", tie_breaker).alias("row"))
    )
    representative_keys = groups.filter("is_first").select(join_key).distinct()
    return deduplicated.join(representative_keys, "key", "left_semi").select("row.*")


def _compute_simhash(
    shingle_words: int, doc_id: int | None, text_key: int, text: bytes
) -> Iterator[tuple]:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    yield doc_id, text_key, np.packbits(2 * bit_counts > len(hashes)).view(
        np.int64
    ).item()
