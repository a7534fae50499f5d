"""Remove passages duplicated from earlier documents, using seed-and-extend matching.

Winnowing selects one anchor in every window of ``min_words``: the word n-gram with the lowest
hash. Identical windows select the same anchor, so a join on anchors finds every repeat. An anchor's
context is the span of all windows that selected it.

Each occurrence of an anchor is paired only with the earliest one, avoiding an all-pairs comparison,
and the match is extended in both directions. Windows that cross a mismatch may still match another
document with the same mismatch, so they are reseeded with a seed that includes it. The few still
unresolved after several passes use the whole window as their seed, which ends the search without
missing any match. Finally, overlapping or adjacent matches are merged into maximal repeats.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from claimsift.llm.batches import flat_map
from claimsift.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    wrap_with_document_key,
    text_or_empty,
)
from claimsift.llm.plumbing import with_columns_evaluated_once, stored
from claimsift.operators.joins import join_lookup

# The base of the rolling hash: odd, so that it has an inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_POSITION_BITS = 32
_MISMATCH_PASSES = 3

# A span of ``length`` words that occurs in its document at each offset in ``starts``.
_SPAN_SCHEMA = "doc_id long, text_key long, starts array<int>, length int"
_ANCHOR_SCHEMA = f"{_SPAN_SCHEMA}, seed long, seed_start int, digest long"
_CONTEXT_SCHEMA = (
    f"{_SPAN_SCHEMA}, seed long, seed_start int, seed_end int, words binary"
)


def find_and_remove_repeats(
    documents: DataFrame, min_words: int = 50, anchor_words: int = 10
) -> DataFrame:
    """Return each row's ``doc_id``, its maximal ``repeats``, and its ``text`` with them removed.

    A word is repeated if it lies in a window of ``min_words`` that also occurs in the original text
    of a document with a smaller id. Each repeat is a zero-based word range from ``start`` to
    ``end`` (exclusive). Remaining words retain their trailing whitespace.

    Null texts stay null, and texts shorter than a window are unchanged. Rows with a null id are
    excluded from matching. Rows with the same id are not deduplicated against each other, and each
    gets its own result. Empty input returns an empty result, and other columns are ignored.
    """
    deduplicated = _remove_repeats(
        documents.select("doc_id", "text"), min_words, anchor_words
    )
    return deduplicated.select("doc_id", "repeats", "text")


def deduplicate_passages(
    documents: DataFrame, min_words: int = 50, anchor_words: int = 10
) -> DataFrame:
    """Rewrite ``text`` as ``find_and_remove_repeats`` does, dropping fully duplicated documents."""
    deduplicated = _remove_repeats(documents, min_words, anchor_words)
    retained = deduplicated.where((size("repeats") == 0) | (col("text") != ""))
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _remove_repeats(
    documents: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    if not 0 < anchor_words <= min_words:
        raise ValueError("An anchor must have at least one word and fit into a window")
    texts = documents.select(
        *key_columns(), text_or_empty().cast("binary").alias("text")
    )
    matches = _find_duplicate_spans(
        texts.where(col("doc_id").isNotNull()), min_words, anchor_words
    )
    with_matches = join_lookup(
        wrap_with_document_key(documents),
        _collect_spans_by_document(matches, "starts", "length"),
        DOCUMENT_KEY,
        "left",
    )
    # Only serialize texts with matches to the Python workers.
    matched_text = when(col("stretches").isNotNull(), col("row.text").cast("binary"))
    deduplicated = with_columns_evaluated_once(
        with_matches, cut=_remove_matches(matched_text, col("stretches"))
    )
    text = coalesce(col("cut.text").cast("string"), col("row.text"))
    return deduplicated.select("doc_id", "row", "cut.repeats", text.alias("text"))


def _collect_spans_by_document(spans: DataFrame, *columns: str) -> DataFrame:
    """Collect each document's distinct spans. The set size is bounded by the document length."""
    return stored(
        spans.groupBy(*DOCUMENT_KEY).agg(
            collect_set(struct(*columns)).alias("stretches")
        )
    )


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Find duplicate spans of ``min_words`` or more, covering every window seen in an earlier document."""
    anchors = stored(
        flat_map(
            texts, partial(_extract_anchors, min_words, anchor_words), _ANCHOR_SCHEMA
        )
    )
    seeds = stored(_with_earliest_occurrence(anchors, "digest"))
    # A context with the same digest as the earliest one matches in full, so its words aren't needed.
    is_full_match = (col("digest") == col("earliest.digest")) & (
        col("doc_id") > col("earliest.doc_id")
    )
    match_dfs = [seeds.where(is_full_match)]
    candidates = seeds.where(~is_full_match & col("varied"))
    candidates = _collect_spans_by_document(
        candidates, "starts", "length", "seed", "seed_start"
    )
    extract_contexts = partial(_extract_contexts, anchor_words)
    contexts = stored(
        flat_map(
            join_lookup(texts, candidates, DOCUMENT_KEY),
            extract_contexts,
            _CONTEXT_SCHEMA,
        )
    )
    while not contexts.isEmpty():
        paired = _with_earliest_occurrence(contexts, "words", "seed_start").drop(
            "varied"
        )
        extend = partial(
            _extend_seed_match, min_words, len(match_dfs) > _MISMATCH_PASSES
        )
        extended = stored(flat_map(paired, extend, _CONTEXT_SCHEMA))
        match_dfs.append(extended.where(col("seed").isNull()))
        contexts = extended.where(col("seed").isNotNull())
    return reduce(
        DataFrame.union,
        (df.select(*DOCUMENT_KEY, "starts", "length") for df in match_dfs),
    )


def _with_earliest_occurrence(
    occurrences: DataFrame, content_col: str, *extra_cols: str
) -> DataFrame:
    """Join each occurrence of a seed shared by several documents to the ``earliest`` one."""
    shared_seeds = occurrences.groupBy("seed").agg(
        F.min(struct("doc_id", content_col, *extra_cols)).alias("earliest"),
        F.max("doc_id").alias("latest"),
        (F.min(content_col) != F.max(content_col)).alias("varied"),
    )
    shared_seeds = shared_seeds.where(col("earliest.doc_id") < col("latest")).drop(
        "latest"
    )
    return join_lookup(occurrences, shared_seeds, ["seed"])


def _extract_anchors(
    min_words: int, anchor_words: int, doc_id: int, text_key: int, text: bytes
) -> Iterator[tuple]:
    """Yield a text's anchors, one row per distinct context, so periodic text produces few rows."""
    words = text.split()
    if len(words) < min_words:
        return
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(words), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(len(words), _HASH_BASE_INVERSE, np.uint64).cumprod()

    seeds = (prefix_sums[anchor_words:] - prefix_sums[:-anchor_words]) * inverse_powers[
        : len(prefix_sums) - anchor_words
    ]
    min_positions = _sliding_argmin(seeds, min_words - anchor_words + 1)
    change_points = np.flatnonzero(min_positions[1:] != min_positions[:-1]) + 1
    starts = np.concatenate([[0], change_points])
    ends = np.concatenate([change_points, [len(min_positions)]]) + min_words - 1
    anchors = min_positions[starts]
    digests = (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]

    columns = (
        ends - starts,
        seeds[anchors].view(np.int64),
        anchors - starts,
        digests.view(np.int64),
    )
    starts_by_context = defaultdict(list)
    for start, context in zip(
        starts.tolist(), zip(*(column.tolist() for column in columns))
    ):
        starts_by_context[context].append(start)
    for context, context_starts in starts_by_context.items():
        yield doc_id, text_key, context_starts, *context


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's leftmost minimum, comparing only the high bits."""
    minima = values >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(values), dtype=np.uint64
    )
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & (2**_POSITION_BITS - 1)).view(np.int64)


def _extract_contexts(
    anchor_words: int, doc_id: int, text_key: int, text: bytes, anchors: Sequence[dict]
) -> Iterator[tuple]:
    words = text.split()
    for starts, length, seed, seed_start in map(dict.values, anchors):
        context = b" ".join(words[starts[0] : starts[0] + length])
        yield doc_id, text_key, starts, length, seed, seed_start, seed_start + anchor_words, context


def _extend_seed_match(
    min_words: int,
    seed_whole_windows: bool,
    doc_id: int,
    text_key: int,
    starts: Sequence[int],
    length: int,
    seed: int,
    seed_start: int,
    seed_end: int,
    words: bytes,
    earliest: dict,
) -> Iterator[tuple]:
    """Yield any match with the earliest context as a null-seed row, then reseeded unresolved spans."""
    context_words = words.split()
    earliest_words = earliest["words"].split()
    offset = earliest["seed_start"] - seed_start

    def make_span(begin: int, end: int) -> tuple:
        return doc_id, text_key, [start + begin for start in starts], end - begin

    def reseed(begin: int, end: int, new_start: int, new_end: int) -> tuple:
        hash_input = b"%d %d %b" % (
            seed,
            new_start - seed_start,
            b" ".join(context_words[new_start:new_end]),
        )
        new_seed = xxhash.xxh3_64_intdigest(hash_input) - 2**63
        context = b" ".join(context_words[begin:end])
        return (
            *make_span(begin, end),
            new_seed,
            new_start - begin,
            new_end - begin,
            context,
        )

    if (
        context_words[seed_start:seed_end]
        != earliest_words[seed_start + offset : seed_end + offset]
    ):
        # Hash collision: rehash to separate the two seeds.
        yield reseed(0, length, seed_start, seed_end)
        return
    match_start, match_end = seed_start, seed_end
    min_start = max(0, -offset)
    max_end = min(length, len(earliest_words) - offset)
    while (
        match_start > min_start
        and context_words[match_start - 1] == earliest_words[match_start - 1 + offset]
    ):
        match_start -= 1
    while (
        match_end < max_end
        and context_words[match_end] == earliest_words[match_end + offset]
    ):
        match_end += 1

    if match_end - match_start >= min_words and doc_id > earliest["doc_id"]:
        yield *make_span(match_start, match_end), None, None, None, None
    if seed_whole_windows:
        for begin, end in enumerate(range(min_words, length + 1)):
            if begin < match_start or end > match_end:
                yield reseed(begin, end, begin, end)
        return
    if match_start > 0:
        yield reseed(
            0, min(length, match_start - 1 + min_words), match_start - 1, seed_end
        )
    begin = max(match_start, match_end + 1 - min_words)
    if length - begin >= min_words:
        yield reseed(begin, length, seed_start, match_end + 1)


def _remove_matches(text: Column, matches: Column) -> Column:
    """Merge the matches into ``repeats`` and return them with the remaining ``text``."""
    result_schema = StructType.fromDDL(
        "repeats array<struct<start: int, end: int>>, text binary"
    )
    arrow_type = to_arrow_type(result_schema)

    def remove_spans(text_batch: pa.Array, match_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _remove_spans_from_text, text_batch.to_pylist(), match_batch.to_pylist()
            ),
            arrow_type,
        )

    return arrow_udf(remove_spans, result_schema)(text, matches)


def _remove_spans_from_text(text: bytes | None, matches: Sequence[dict] | None) -> dict:
    if not matches:
        return {"repeats": [], "text": None}
    repeats: list[dict] = []
    spans = (
        (start, start + match["length"])
        for match in matches
        for start in match["starts"]
    )
    for start, end in sorted(spans):
        if repeats and start <= repeats[-1]["end"]:
            repeats[-1]["end"] = max(repeats[-1]["end"], end)
        else:
            repeats.append({"start": start, "end": end})
    words = re.findall(rb"\s*\S+\s*", text)
    for repeat in reversed(repeats):
        del words[repeat["start"] : repeat["end"]]
    return {"repeats": repeats, "text": b"".join(words)}
