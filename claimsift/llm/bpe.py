"""Encode and decode documents with a byte-level BPE tokenizer, without a shuffle."""

import json
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from claimsift.llm.batches import offsets, split_batch_by_size
from claimsift.llm.documents import text_or_empty
from claimsift.llm.vocabulary import Vocabulary
from claimsift.sources.files import Location

# Byte-level pre-tokenization regex, parameterized by the letter, number and whitespace classes.
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Tokenizer files map these bytes to themselves, and all others to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MAX_BMP_CODE_POINT = 0xFFFF

_BYTES_AT_ONCE = 2**21
_REMEMBERED_WORDS = 2**19


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer's pickled, broadcast lookup tables. Their size is bounded by the vocabulary."""

    splitter: Broadcast
    vocabulary: Broadcast
    spellings: Broadcast

    def encode(self, documents_df: DataFrame) -> DataFrame:
        """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``packed``.

        ``packed`` holds the ids as little-endian unsigned 32-bit integers. Texts are not truncated,
        no tokens are added, and special tokens in the text map to their ids. Null and empty texts
        have no tokens, and invalid UTF-8 is read as U+FFFD. Null ids and duplicate rows are
        preserved, empty input gives an empty result, and other columns are ignored.
        """
        texts_df = documents_df.select(
            col("doc_id").cast("long"), text_or_empty().cast("binary")
        )
        return texts_df.mapInArrow(
            partial(_encode_batches, self.splitter, self.vocabulary),
            "doc_id long, n_tokens long, token_ids array<int>, packed binary",
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Replace ``token_ids`` with the decoded ``text``, overwriting any existing ``text`` column.

        Special tokens are included in the output. Null arrays and null or unknown ids produce no
        text. Invalid UTF-8 is replaced with U+FFFD.
        """
        input_df = encoded_df.drop("text")
        schema = StructType(
            [*input_df.drop("token_ids").schema, StructField("text", BinaryType())]
        )
        decoded_df = input_df.mapInArrow(
            partial(_decode_batches, self.spellings), schema
        )
        return decoded_df.withColumn(
            "text", make_valid_utf8(col("text").cast("string"))
        )


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Read a byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""
    config = json.loads(Location(spark, path).read_text())
    _validate_byte_level_bpe(config)
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable_bytes)}

    def to_bytes(token: str) -> bytes:
        return token.translate(byte_decoder).encode("latin-1")

    model = config["model"]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    token_to_id = {
        to_bytes(token): idx
        for token, idx in model["vocab"].items()
        if token not in special_tokens
    }
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    vocabulary = Vocabulary(
        token_to_id, [(to_bytes(left), to_bytes(right)) for left, right in merges]
    )
    id_to_token = {idx: token for token, idx in token_to_id.items()}
    id_to_token |= {idx: token.encode() for token, idx in special_tokens.items()}
    decode_table = pa.array(
        [id_to_token.get(idx, b"") for idx in range(max(id_to_token) + 1)], pa.binary()
    )
    # Unlike a plain broadcast, cloudpickle ships the class definitions along with the tables.
    pickled_tables = map(
        cloudpickle.dumps,
        (_build_pre_tokenizer(special_tokens), vocabulary, decode_table),
    )
    return Tokenizer(*map(spark.sparkContext.broadcast, pickled_tables))


def _validate_byte_level_bpe(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or description["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in description["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


@dataclass(frozen=True)
class _PreTokenizer:
    """Splits text into ``special`` tokens and words."""

    special: Mapping[str, int]
    special_pattern: re.Pattern
    word_pattern: re.Pattern
    basic_word_pattern: re.Pattern

    def split(self, raw: bytes) -> list[str]:
        text = raw.decode(errors="replace")
        # Most texts stay within the BMP (up to U+FFFF), and BMP-only classes are several times faster.
        is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
        find_words = (
            self.basic_word_pattern if is_bmp_only else self.word_pattern
        ).findall
        words = []
        for i, part in enumerate(self.special_pattern.split(text)):
            words += [part] if i % 2 else find_words(part)
        return words


def _build_pre_tokenizer(special_tokens: Mapping[str, int]) -> _PreTokenizer:
    longest_first = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    special_pattern = re.compile(f"({longest_first or '(?!)'})")
    word_patterns = map(_compile_word_pattern, (sys.maxunicode, _MAX_BMP_CODE_POINT))
    return _PreTokenizer(special_tokens, special_pattern, *word_patterns)


def _compile_word_pattern(last: int) -> re.Pattern:
    def format_ranges(character_class: str) -> str:
        ranges = (
            bounds
            for bounds in _get_code_point_ranges(character_class)
            if bounds[0] <= last
        )
        return "".join(
            f"\\U{start:08x}-\\U{min(end, last):08x}" for start, end in ranges
        )

    return re.compile(
        _WORD_PATTERN_TEMPLATE.format(
            L=format_ranges(r"\p{L}"), N=format_ranges(r"\p{N}"), S=format_ranges(r"\s")
        )
    )


@cache
def _get_code_point_ranges(character_class: str) -> list[tuple[int, int]]:
    """Return the code point ranges that the ``tokenizers`` library matches for a character class.

    Regex engines use different Unicode versions and would otherwise split newer scripts differently.
    """
    splitter = Split(Regex(f"[^{character_class}]+"), "removed")
    ranges = []
    for plane in np.arange(sys.maxunicode + 1, dtype="<u4").reshape(
        -1, _MAX_BMP_CODE_POINT + 1
    ):
        matches = splitter.pre_tokenize_str(
            plane.tobytes().decode("utf-32-le", "replace")
        )
        ranges += [(ord(chars[0]), ord(chars[-1])) for chars, _ in matches]
    return ranges


class _CachedWordEncoder:
    """Encodes words using a bounded cache, since most words repeat."""

    def __init__(
        self, vocabulary: Vocabulary, special_tokens: Mapping[str, int]
    ) -> None:
        self._vocabulary = vocabulary
        self._always_kept = len(special_tokens)
        self._words = pa.array(list(special_tokens), pa.string())
        self._tokens = pa.array(
            [[token_id] for token_id in special_tokens.values()], pa.list_(pa.int32())
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > self._always_kept + _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            num_retained = self._always_kept + _REMEMBERED_WORDS // 2
            self._words, self._tokens = (
                self._words[:num_retained],
                self._tokens[:num_retained],
            )
        dict_encoded = words.dictionary_encode()
        cache_indices = (
            pc.index_in(dict_encoded.dictionary, self._words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        uncached_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        tokens = self._vocabulary.encode(uncached_words.cast(pa.binary()).to_pylist())
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._tokens = pa.concat_arrays([self._tokens, tokens])
        return self._tokens.take(cache_indices[dict_encoded.indices.to_numpy()])


def _encode_batches(
    splitter: Broadcast, vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pre_tokenizer = cloudpickle.loads(splitter.value)
    encoder = _CachedWordEncoder(
        cloudpickle.loads(vocabulary.value), pre_tokenizer.special
    )
    for batch in batches:
        for chunk in split_batch_by_size(
            batch, pc.binary_length(batch[1]), _BYTES_AT_ONCE
        ):
            word_lists = map(pre_tokenizer.split, chunk[1].to_pylist())
            words = pa.array(word_lists, pa.list_(pa.string()), size=len(chunk))
            tokens_by_word = encoder.encode(words.flatten())
            token_ids = tokens_by_word.flatten().to_numpy()
            doc_offsets = tokens_by_word.offsets.to_numpy()[words.offsets.to_numpy()]
            yield pa.record_batch(
                {
                    "doc_id": chunk[0],
                    "n_tokens": np.diff(doc_offsets).astype(np.int64),
                    "token_ids": pa.ListArray.from_arrays(doc_offsets, token_ids),
                    "packed": _split_bytes(
                        pa.py_buffer(token_ids.astype("<u4")), 4 * doc_offsets
                    ),
                }
            )


def _decode_batches(
    spellings: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decode_table = cloudpickle.loads(spellings.value)
    for batch in batches:
        id_lists = batch["token_ids"]
        token_ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (token_ids >= 0) & (token_ids < len(decode_table))
        token_bytes = decode_table.take(token_ids[is_known])
        doc_offsets = offsets(is_known)[
            offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        byte_offsets = offsets(pc.binary_length(token_bytes).to_numpy())[doc_offsets]
        texts = _split_bytes(token_bytes.buffers()[2], byte_offsets)
        yield batch.append_column("text", texts).drop_columns(["token_ids"])


def _split_bytes(data: pa.Buffer, byte_offsets: Sequence[int]) -> pa.Array:
    offsets_buffer = pa.array(byte_offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(byte_offsets) - 1, [None, offsets_buffer, data]
    )
