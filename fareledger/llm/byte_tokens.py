"""Byte-level BPE tokenization that applies merges to the distinct words of a corpus.

The first pass pre-tokenizes the texts and counts words. The most frequent words that fit the
broadcast size limit are partitioned across tasks, encoded (see ``merge_replay``) and broadcast with
their token ids. The second pass processes a few megabytes of text at a time: it looks up each word,
encodes the misses and concatenates the ids. Texts are never shuffled, and the output matches
tiktoken's ``encode_ordinary`` regardless of the broadcast size.

Null text is treated as empty: it has no token ids and decodes to empty bytes. Texts and words are
never truncated, and special tokens are encoded as ordinary text. Each input row produces one output
row, regardless of its id or any duplicates. Empty input produces empty output, and other columns
are ignored.
"""

import base64
import os
import string
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length
from tokenizers import Regex, pre_tokenizers

from fareledger.functions.columns import alias_columns
from fareledger.llm.batches import slice_batches
from fareledger.llm.corpus import doc_id, text_or_empty
from fareledger.llm.merge_replay import apply_bpe_merges
from fareledger.sources.scratch import staged

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Pre-tokenization pattern for the rank files. Each match is a word and is encoded independently.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LATIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# ASCII whitespace, and every byte that can start a whitespace character in UTF-8.
_WHITESPACE_BYTES = b"\t\n\v\f\r "
_POSSIBLE_WHITESPACE_BYTES = _WHITESPACE_BYTES + b"\xc2\xe1\xe2\xe3"

_TEXT_BATCH_BYTES = 4 * 1024 * 1024
_MERGE_BATCH_BYTES = 256 * 1024
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

Ranks = Mapping[bytes, int]
_Batches = Iterable[pa.RecordBatch]


class _PretokenizedTexts(NamedTuple):
    """Dictionary-encoded ``texts``: indices into ``chunks``, which hold indices into ``words``."""

    texts: pa.ListArray
    chunks: pa.ListArray
    words: pa.BinaryArray


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load a BPE rank file, by default from the ``TOKENIZER_DIR`` directory."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


def encode(
    docs: DataFrame, ranks: Ranks, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Tokenize each document, returning ``(doc_id, ids)``."""
    texts = _select_texts(docs)
    return texts.mapInArrow(
        _build_encoder(texts, ranks, broadcast_bytes), "doc_id long, ids array<int>"
    )


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column (added or replaced), skipping null and unknown ids.

    The column is binary rather than string because a truncated id sequence can end mid-character.
    """
    decoder = _build_decoder(df.sparkSession, ranks)
    return df.withColumn("decoded", arrow_udf(decoder, "binary")("ids"))


def encode_and_decode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Return ``(doc_id, packed, decoded)``: ids as little-endian uint32, and the decoded bytes."""
    texts = _select_texts(docs)
    encoder = _build_encoder(texts, ranks, MAX_BROADCAST_BYTES)
    decoder = _build_decoder(docs.sparkSession, ranks)

    def round_trip_batches(batches: _Batches) -> _Batches:
        for batch in encoder(batches):
            packed = [
                ids.values.to_numpy().astype("<u4").tobytes() for ids in batch["ids"]
            ]
            decoded = decoder(batch["ids"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "packed": packed, "decoded": decoded}
            )

    return texts.mapInArrow(
        round_trip_batches, "doc_id long, packed binary, decoded binary"
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        *alias_columns(doc_id=doc_id(), text=text_or_empty().cast("binary"))
    )


def _build_encoder(
    texts: DataFrame, ranks: Ranks, broadcast_bytes: int
) -> Callable[[_Batches], _Batches]:
    sc = texts.sparkSession.sparkContext
    ranks_bc = sc.broadcast(dict(ranks))
    word_table_bc = sc.broadcast(_build_word_table(texts, ranks_bc, broadcast_bytes))

    def encode_batches(batches: _Batches) -> _Batches:
        for batch in slice_batches(batches, "text", _TEXT_BATCH_BYTES):
            pretokenized = _pretokenize(batch["text"])
            ids_by_word = _lookup_token_ids(
                pretokenized.words, word_table_bc.value, ranks_bc.value
            )
            ids = _gather_lists(
                pretokenized.texts, _gather_lists(pretokenized.chunks, ids_by_word)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return encode_batches


def _build_word_table(
    texts: DataFrame, ranks_bc: Broadcast, max_bytes: int
) -> pa.Table:
    """Build a ``(word, ids)`` table of the most frequent repeated words, up to ``max_bytes``."""

    def count_words(batches: _Batches) -> _Batches:
        for batch in slice_batches(batches, "text", 2 * _TEXT_BATCH_BYTES):
            chunks_by_text, chunks, words = _pretokenize(batch["text"])
            if len(words):
                weights = np.bincount(chunks_by_text.values)[
                    chunks.value_parent_indices().to_numpy()
                ]
                counts = np.bincount(chunks.values, weights).astype(np.int64)
                yield pa.record_batch({"word": words, "count": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word binary, count long"
    )
    magnitude = length(F.bin(F.sum("count"))).alias("magnitude")
    words = staged(partial_counts.groupBy("word").agg(magnitude).where("magnitude > 1"))

    # Each entry stores two offsets, the word, and at most one token id per byte of the word.
    bucket_sizes = words.groupBy("magnitude").agg(F.sum(8 + 5 * length("word")))
    buckets = sorted(bucket_sizes.collect(), reverse=True)
    in_budget = np.cumsum([size for _, size in buckets]) <= max_bytes
    is_frequent = col("magnitude").isin(
        [bits for (bits, _), fits in zip(buckets, in_budget) if fits]
    )
    frequent_words = words.where(is_frequent).select("word").repartition("word")
    return frequent_words.mapInArrow(
        lambda batches: _encode_word_batches(batches, ranks_bc.value),
        "word binary, ids array<int>",
    ).toArrow()


def _encode_word_batches(batches: _Batches, ranks: Ranks) -> _Batches:
    for batch in slice_batches(batches, "word", _MERGE_BATCH_BYTES):
        ids = pa.array(
            apply_bpe_merges(batch["word"].to_pylist(), ranks), _TOKEN_IDS_TYPE
        )
        yield pa.record_batch({"word": batch["word"], "ids": ids})


def _lookup_token_ids(
    words: pa.BinaryArray, word_table: pa.Table, ranks: Ranks
) -> pa.ListArray:
    """Look up each word's token ids, applying BPE merges to words missing from the table."""
    hits = word_table.filter(pc.is_in(word_table["word"], words))
    misses = words.filter(pc.invert(pc.is_in(words, hits["word"].combine_chunks())))
    batches = [
        *hits.to_batches(),
        *_encode_word_batches([pa.record_batch({"word": misses})], ranks),
    ]
    keys = pa.chunked_array(
        [batch["word"].cast(words.type) for batch in batches], words.type
    )
    ids = pa.chunked_array(
        [batch["ids"].cast(_TOKEN_IDS_TYPE) for batch in batches], _TOKEN_IDS_TYPE
    )
    return ids.combine_chunks().take(pc.index_in(words, keys.combine_chunks()))


def _pretokenize(texts: pa.Array) -> _PretokenizedTexts:
    """Split texts at guaranteed word boundaries, then run the regex once per distinct chunk."""
    text_bytes = b"".join(texts.to_pylist())
    text_offsets = np.append(0, np.cumsum(pc.binary_length(texts)))
    offsets = _find_safe_split_offsets(text_bytes, text_offsets)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text_bytes)]
    chunks = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()

    words_by_chunk = _split_chunks_into_words(chunks.dictionary.cast(pa.binary()))
    words = words_by_chunk.values.dictionary_encode()
    return _PretokenizedTexts(
        pa.ListArray.from_arrays(
            np.searchsorted(offsets, text_offsets), chunks.indices
        ),
        pa.ListArray.from_arrays(words_by_chunk.offsets, words.indices),
        words.dictionary.cast(pa.binary()),
    )


def _find_safe_split_offsets(text_bytes: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets in the concatenated texts that no word can span.

    These are text boundaries, the ends of letter runs, and the offset before the last character of
    a whitespace run that is followed by more text. Only a space can attach to the following word;
    other whitespace characters form their own chunk.
    """

    def byte_mask(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            text_bytes.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    data = np.frombuffer(text_bytes, np.uint8)
    is_letter = byte_mask(string.ascii_letters.encode())
    after_space = np.zeros(len(data) + 1, bool)
    after_space[1:-1] = (
        byte_mask(_WHITESPACE_BYTES)[:-1] & ~byte_mask(_POSSIBLE_WHITESPACE_BYTES)[1:]
    )
    after_space[text_offsets] = False

    is_boundary = np.roll(after_space, -1)
    is_boundary[1:] |= after_space[1:] & (data != ord(" "))
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _split_chunks_into_words(chunks: pa.BinaryArray) -> pa.ListArray:
    """Split each chunk into words. Most are a single Latin word and take an Arrow fast path."""
    is_word = pc.match_substring_regex(chunks.view(pa.string()), _LATIN_WORD_PATTERN)
    latin_words = chunks.filter(is_word).view(pa.string())
    singletons = pa.ListArray.from_arrays(np.arange(len(latin_words) + 1), latin_words)
    matches = pa.array(
        _match_words(chunks.filter(pc.invert(is_word)).to_pylist()), singletons.type
    )
    word_cumsum = np.cumsum(is_word)
    indices = np.where(
        is_word,
        word_cumsum - 1,
        len(latin_words) + np.arange(len(chunks)) - word_cumsum,
    )
    return pa.concat_arrays([singletons, matches]).take(indices)


def _match_words(chunks: Iterable[bytes]) -> list[list[str]]:
    """Split each chunk into words using ``WORD_PATTERN``.

    The set of letters depends on the Unicode version. The faster ``regex`` engine uses a newer
    version than tiktoken, so it only handles ASCII chunks.
    """
    split_ascii = regex.compile(WORD_PATTERN).findall
    split_unicode = pre_tokenizers.Split(
        Regex(WORD_PATTERN), "isolated"
    ).pre_tokenize_str
    texts = (chunk.decode(errors="replace") for chunk in chunks)
    return [
        split_ascii(t) if t.isascii() else [word for word, _ in split_unicode(t)]
        for t in texts
    ]


def _gather_lists(indices: pa.ListArray, lists: pa.ListArray) -> pa.ListArray:
    """For each list of indices, concatenate the lists at those indices."""
    gathered = lists.take(indices.values)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(indices.offsets), gathered.values
    )


def _build_decoder(spark: SparkSession, ranks: Ranks) -> Callable[[pa.Array], pa.Array]:
    """Build a function that decodes token id lists to bytes, broadcasting only the vocabulary."""
    vocab_bc = spark.sparkContext.broadcast(
        pa.record_batch(
            {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
        )
    )

    def decode_ids(ids: pa.Array) -> pa.Array:
        tokens = vocab_bc.value["bytes"].take(
            pc.index_in(ids.flatten(), vocab_bc.value["id"])
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.fill_null(b"")), b""
        )

    return decode_ids
