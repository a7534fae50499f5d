"""Quality filters based on repetition counts and distance from a per-language reference.

Each document has two histograms, one over character classes and one over its language's common
words. Both are compared with a reference by Jensen-Shannon distance. The first detects excessive
uppercase and symbol noise, the second keyword lists and gibberish. Everything runs in the JVM.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log2,
    lower,
    percentile,
    regexp_extract,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from claimsift.llm.documents import text_or_empty, split_words
from claimsift.llm.plumbing import (
    array_sum,
    with_columns_evaluated_once,
    constant,
    bind_once,
    stored,
)
from claimsift.operators.joins import join_lookup

REPEAT_WINDOW = 5

# Fast path for most characters: enumerated in a separate class, they are matched by table lookup.
_ASCII_LOWERCASE_OR_SPACE_PATTERN = f"[{ascii_lowercase} ]+"
# The character classes are whitespace, lowercase or caseless letters, the next three, and "other".
_WHITESPACE_OR_LOWERCASE_PATTERN = r"[\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_CAPITALS_DIGITS_PUNCTUATION = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:!?'"()\p{Pd}\p{Pi}\p{Pf}¿¡、。，""",
)
_NUM_CHAR_CLASSES = len(_CAPITALS_DIGITS_PUNCTUATION) + 3

# A language's most common words are short, so longer ones always count as "other".
_COMMON_WORD_CHARS = 4
# A common word must appear in this fraction of texts, regardless of its term frequency.
_MIN_DOCUMENT_FREQUENCY = 0.1

# Minimum text count, fraction of total weight and common-word ratio for an established language.
# Without these, a few mislabelled keyword lists would let such lists pass in every language.
_ESTABLISHED_MIN_TEXTS = 10
_ESTABLISHED_MIN_WEIGHT = 0.01
_ESTABLISHED_MIN_COMMON_WORD_RATIO = 0.05

# Texts are bucketed by word count into log-scale bands with this growth factor.
_BAND_FACTOR = 1.02
# A band's total weight is capped at this quantile of its language's band sizes.
_FULL_BAND_QUANTILE = 0.8
# Percentiles require integer frequencies, so weights are scaled by this factor.
_WEIGHT_SCALE = 10**6

_REFERENCES_SCHEMA = (
    "array<struct<language: string, char_shares: array<double>,"
    " words: array<string>, word_shares: array<double>, is_established: boolean>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document. Distances range from 0 to 1.

    A text below ``min_chars_compared`` or ``min_words_compared`` is too short for that histogram
    to be meaningful, and passes the comparison.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.25
    max_word_distance: float = 0.2
    min_chars_compared: int = 200
    min_words_compared: int = 50


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over character classes, and over ``words`` plus an "other" bin.

    A reference applies to texts with a different language tag only if it ``is_established``.
    """

    language: str
    char_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]
    is_established: bool = True


def fit_language_references(
    documents: DataFrame,
    num_common_words: int = 16,
    min_words: int = 50,
    min_texts: int = 5,
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` with ``min_texts`` distinct texts of ``min_words`` or more.

    All qualifying texts are used after deduplication, and character shares are medians. Near
    duplicates have similar lengths, so texts of an overrepresented length are downweighted. This
    makes the fit robust to large duplicate clusters and to a minority of low-quality texts. If most
    of a language may be low quality, fit on trusted documents instead. Languages are grouped by
    the first two or three letters of their tag, which bounds the result size; untagged texts form
    one language.
    """
    texts = documents.select(
        _extract_language_code().alias("language"), text_or_empty().alias("text")
    )
    profiles = _with_histograms(texts).filter(col("n_words") >= max(min_words, 1))
    profiles = stored(
        profiles.select(
            "language",
            "n_words",
            "char_shares",
            xxhash64("text").alias("text_key"),
            array_join("short_words", " ").alias("short_words"),
        ).distinct()
    )
    weighted = _weighted(profiles)
    scaled_weight = ceil(col("weight") * _WEIGHT_SCALE)
    # Rounding bounds the number of distinct values the percentile aggregate has to buffer.
    rounded_shares = (
        F.round(col("char_shares")[i], 3) for i in range(_NUM_CHAR_CLASSES)
    )
    medians = array(
        *(percentile(share, 0.5, scaled_weight) for share in rounded_shares)
    )
    language_stats = (
        weighted.groupBy("language")
        .agg(
            F.count("*").alias("texts"),
            F.round(F.sum("weight"), 6),
            medians.alias("medians"),
        )
        .filter(col("texts") >= min_texts)
        .join(_find_most_common_words(weighted, num_common_words), "language", "left")
    )
    references = []
    stats_rows = sorted(language_stats.collect())
    total_weight = sum(weight for _, _, weight, *_ in stats_rows)
    for language, n_texts, weight, medians, common_words in stats_rows:
        common_words = [
            entry
            for entry in common_words or []
            if entry.spread >= _MIN_DOCUMENT_FREQUENCY * weight
        ]
        shares = [entry.uses / weight for entry in common_words]
        references.append(
            LanguageReference(
                language,
                char_shares=[median / sum(medians) for median in medians],
                words=[entry.word for entry in common_words],
                word_shares=[*shares, max(0.0, 1 - sum(shares))],
                is_established=n_texts >= _ESTABLISHED_MIN_TEXTS
                and weight >= _ESTABLISHED_MIN_WEIGHT * total_weight
                and sum(shares) >= _ESTABLISHED_MIN_COMMON_WORD_RATIO,
            )
        )
    return references


def assess_quality(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return quality metrics and a verdict for each row of ``doc_id``, ``text`` and ``lang``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in any five-word window that occurs more than once. ``base_failed`` flags texts
    that are too short or too repetitive. The others are ``kept`` if they are close to their
    language's reference or, since tags can be wrong, to any established one; ``reference`` names
    the one used. A language without a reference is compared only with the established ones.

    Null text is treated as empty and fails. With no applicable reference, the distances are null
    and only the base rules apply. Rows are evaluated independently, so null ids and duplicate rows
    are preserved, and empty input returns an empty result. Other columns are ignored.
    """
    return _apply_quality_rules(documents, col("doc_id"), references, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        _count_chars("#*$%&|<>", col("rare_chars")).cast("long").alias("n_symbols"),
        _count_duplicate_lines(col("text")).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        "base_failed",
        "kept",
        "nearest.reference",
        "nearest.char_distance",
        "nearest.word_distance",
    )


def filter_by_quality(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with columns unchanged and no shuffle."""
    assessed = _apply_quality_rules(
        documents, struct("*").alias("row"), references, rules
    )
    return assessed.filter("kept").select("row.*")


def _extract_language_code() -> Column:
    return regexp_extract(lower(text_or_empty("lang")), "^[a-z]{2,3}", 0)


def _count_chars(char_class: str, text: Column) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _with_histograms(texts: DataFrame) -> DataFrame:
    text = col("text")
    words = col("words")
    rare_chars = col("rare_chars")
    rare_chars_expr = regexp_replace(
        regexp_replace(text, _ASCII_LOWERCASE_OR_SPACE_PATTERN, ""),
        _WHITESPACE_OR_LOWERCASE_PATTERN,
        "",
    )
    tokenized = with_columns_evaluated_once(
        texts, words=split_words(text), rare_chars=rare_chars_expr
    )
    with_counts = tokenized.withColumns(
        {
            "n_chars": length(text),
            "n_words": size(words).cast("long"),
            "word_chars": length(array_join(words, "")).cast("long"),
            "rare_counts": array(
                *(_count_chars(c, rare_chars) for c in _CAPITALS_DIGITS_PUNCTUATION)
            ),
            "short_words": F.filter(
                words, lambda word: length(word) <= _COMMON_WORD_CHARS
            ),
        }
    )
    counts = concat(
        array(
            col("n_chars") - col("word_chars"), col("word_chars") - length(rare_chars)
        ),
        "rare_counts",
    )
    return with_counts.withColumn(
        "char_shares", _normalize_counts(counts, col("n_chars"))
    )


def _normalize_counts(counts: Column, total: Column) -> Column:
    """Convert counts to fractions of ``total``, appending a bin for the remainder."""
    all_counts = bind_once(
        counts, lambda values: array_append(values, total - array_sum(values, "long"))
    )
    return transform(all_counts, lambda count: count / greatest(total, lit(1)))


def _weighted(profiles: DataFrame) -> DataFrame:
    """Add each text's ``weight``: 1, or less if its length band is overrepresented."""
    banded = profiles.withColumn("band", floor(log(_BAND_FACTOR, "n_words")))
    max_band_weight = percentile("count", _FULL_BAND_QUANTILE).over(
        Window.partitionBy("language")
    )
    weight = least(max_band_weight / col("count"), lit(1.0)).alias("weight")
    band_weights = (
        banded.groupBy("language", "band").count().select("language", "band", weight)
    )
    return join_lookup(banded, stored(band_weights), ["language", "band"])


def _find_most_common_words(profiles: DataFrame, top_n: int) -> DataFrame:
    """Return each language's top words by weighted document (``spread``), then term (``uses``) frequency."""
    words = split("short_words", " ")
    weight = col("weight")
    zero = lit(0.0)
    term_weights = profiles.select(
        "language", explode(words), weight / col("n_words"), zero
    )
    doc_weights = profiles.select(
        "language", explode(array_distinct(words)), zero, weight
    )
    rank_window = Window.partitionBy("language").orderBy(
        desc("spread"), desc("uses"), "word"
    )
    entry = struct("rank", "word", "uses", "spread")
    return (
        term_weights.union(doc_weights)
        .toDF("language", "word", "uses", "spread")
        .filter(col("word").rlike(r"^[\p{L}\p{M}]+$"))
        .groupBy("language", "word")
        .agg(*(F.round(F.sum(name), 6).alias(name) for name in ("uses", "spread")))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .groupBy("language")
        .agg(sort_array(collect_list(entry)).alias("common"))
    )


def _apply_quality_rules(
    documents: DataFrame,
    passthrough_col: Column,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> DataFrame:
    texts = documents.select(
        passthrough_col,
        _extract_language_code().alias("language"),
        text_or_empty().alias("text"),
    )
    metrics = with_columns_evaluated_once(
        _with_histograms(texts),
        n_repeat_words=_count_repeated_words(col("words")),
        nearest=_select_best_reference(references, rules),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_within_threshold = coalesce(col("nearest.excess") <= 1, lit(True))
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & is_within_threshold}
    )


def _select_best_reference(
    references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    """Return the comparison with the document's own language if it passes, else the best match."""
    all_references = constant(
        [asdict(reference) for reference in references], _REFERENCES_SCHEMA
    )

    def find_best_match(candidates: Column) -> Column:
        return array_min(
            transform(
                candidates, lambda reference: _compare_to_reference(reference, rules)
            )
        )

    own_match = find_best_match(
        F.filter(
            all_references, lambda reference: reference.language == col("language")
        )
    )
    # Untagged texts may mix languages, which would make their reference too lenient for others.
    fallbacks = F.filter(
        all_references,
        lambda ref: ref.is_established & (ref.language != "")
        | (ref.language == col("language")),
    )
    return bind_once(
        own_match,
        lambda match: when(match.excess <= 1, match).otherwise(
            find_best_match(fallbacks)
        ),
    )


def _compare_to_reference(reference: Column, rules: QualityRules) -> Column:
    """Return both distances and ``excess``, the larger ratio of divergence to threshold."""
    short_words = col("short_words")
    n_words = col("n_words")
    n_chars = col("n_chars")
    counts = transform(
        reference.words,
        lambda word: (size(short_words) - size(array_remove(short_words, word))).cast(
            "long"
        ),
    )
    divergences = struct(
        _jensen_shannon_divergence(col("char_shares"), reference.char_shares).alias(
            "chars"
        ),
        _jensen_shannon_divergence(
            _normalize_counts(counts, n_words), reference.word_shares
        ).alias("words"),
    )
    char_threshold = _divergence_threshold(
        rules.max_char_distance, size(reference.char_shares), n_chars
    )
    word_threshold = _divergence_threshold(
        rules.max_word_distance, size(reference.word_shares), n_words
    )
    return bind_once(
        divergences,
        lambda divergence: struct(
            greatest(
                lit(0.0),
                when(
                    n_chars >= rules.min_chars_compared,
                    divergence.chars / char_threshold,
                ),
                when(
                    n_words >= rules.min_words_compared,
                    divergence.words / word_threshold,
                ),
            ).alias("excess"),
            reference.language.alias("reference"),
            sqrt(divergence.chars).alias("char_distance"),
            sqrt(divergence.words).alias("word_distance"),
        ),
    )


def _divergence_threshold(
    max_distance: float, num_bins: Column, sample_size: Column
) -> Column:
    """Return the allowed divergence plus the expected finite-sample bias under the reference."""
    return max_distance**2 + (num_bins - 1) / (
        8 * math.log(2) * greatest(sample_size, lit(1))
    )


def _jensen_shannon_divergence(p_dist: Column, q_dist: Column) -> Column:
    """Compute the Jensen-Shannon divergence in bits. Its square root is the distance."""

    def entropy(probability: Column) -> Column:
        return when(probability > 0, -probability * log2(probability)).otherwise(0.0)

    terms = zip_with(
        p_dist,
        q_dist,
        lambda p, q: entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2,
    )
    return greatest(array_sum(terms), lit(0.0))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return bind_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))

    def get_window(first_word: Column, i: Column) -> list[Column]:
        return [first_word, *(words[i + offset] for offset in range(1, REPEAT_WINDOW))]

    window_hashes = transform(
        first_words, lambda first_word, i: xxhash64(*get_window(first_word, i))
    )

    def count_words_in_duplicates(hashes: Column) -> Column:
        indexed_hashes = transform(
            hashes, lambda digest, i: struct(digest.alias("run"), i.alias("at"))
        )
        starts = bind_once(sort_array(indexed_hashes), _find_duplicate_window_starts)
        # Most texts have no duplicate windows and can skip the sort.
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(has_duplicates, bind_once(starts, _count_covered_words)).otherwise(
            0
        )

    return bind_once(window_hashes, count_words_in_duplicates)


def _find_duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        return (entry.run == get(ordered, i - 1).run) | (
            entry.run == get(ordered, i + 1).run
        )

    return sort_array(F.filter(ordered, is_duplicate).at)


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return array_sum(new_word_counts, "long")
