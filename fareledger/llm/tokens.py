"""BPE encoding and decoding using lookup tables of distinct words and vocabulary pieces.

The first pass splits the texts into words and counts them, so each distinct word is tokenized once.
The second pass joins the token ids back by position. This is a map-side join against a size-limited
broadcast table, so it shuffles no per-word or per-token rows. Words that do not fit in the
broadcast fall back to a shuffle join. The output matches what the ``tokenizers`` library returns
for the full text with no added special tokens, truncation or padding.

A null text is treated as empty: it has no ids and decodes to an empty string. Texts of any length
are encoded in full. Each input row produces one output row, regardless of its id or any duplicates.
Empty input produces an empty result, and other columns are ignored.
"""

import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    collect_set,
    length,
    lit,
    octet_length,
    struct,
)
from tokenizers import Tokenizer

from fareledger.functions.columns import alias_columns
from fareledger.llm.batches import slice_batches
from fareledger.llm.corpus import row_key, text_or_empty
from fareledger.operators.scale.joins import join_many_to_one
from fareledger.sources.scratch import staged

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Words are split on ASCII whitespace. Runs of Latin-1 letters are also lowercased and split from
# trailing punctuation, which matches the tokenizer in every Unicode version. All other
# normalization is left to the tokenizer.
_PLAIN_CHUNK_PATTERN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[!-/:;?]*$"
_TRAILING_PUNCTUATION_PATTERN = r"([!-/:;?]+)$"
_PROBE_TEXT = " It's  Café,\nNo.5\tEND!! "

_BATCH_BYTES = 1024 * 1024
_ENCODED_SCHEMA = "doc_id long, ids array<int>, packed binary"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

_Batches = Iterable[pa.RecordBatch]


class _PretokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``texts`` indexes into ``chunks``, which indexes into ``words``."""

    texts: pa.ListArray
    chunks: pa.ListArray
    words: pa.StringArray

    def by_text(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists of each text's words in order."""
        return _gather_lists(self.texts, _gather_lists(self.chunks, word_lists))


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer file, by default from the ``TOKENIZER_DIR`` directory.

    The tokenizer must drop whitespace and mark word ends so words can be encoded independently.
    """
    path = path or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = _pretokenize(pa.array([_PROBE_TEXT]))
    per_word_ids = probe.by_text(_encode_words(probe.words, tokenizer))
    full_text_ids = _encode_words(pa.array([_PROBE_TEXT]), tokenizer)
    if per_word_ids != full_text_ids or json.loads(tokenizer.to_str())["decoder"]:
        raise ValueError(f"{path} does not encode and decode word by word")
    return tokenizer


def encode(
    docs: DataFrame, tokenizer: Tokenizer, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Encode documents as ``(doc_id, ids, packed)``.

    ``packed`` holds the ids as little-endian 32-bit integers.
    """
    texts, encoder = _prepare_encoding(docs, tokenizer, broadcast_bytes)
    return texts.mapInArrow(encoder, _ENCODED_SCHEMA)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``text`` with the space-separated pieces for ``ids``.

    Special tokens are included. Null and unknown ids are skipped.
    """
    df = df.withColumn("text", lit(""))
    return df.mapInArrow(_build_decoder(df.sparkSession, tokenizer), df.schema)


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Run ``decode(encode(docs))`` in one Python worker per task, passing through ``keep_cols``."""
    texts, encoder = _prepare_encoding(docs, tokenizer, MAX_BROADCAST_BYTES, keep_cols)
    decoder = _build_decoder(docs.sparkSession, tokenizer)
    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in docs.select(*keep_cols).dtypes
    ]
    schema = ", ".join([_ENCODED_SCHEMA, *passthrough_fields, "text string"])
    return texts.mapInArrow(lambda batches: decoder(encoder(batches)), schema)


def _prepare_encoding(
    docs: DataFrame,
    tokenizer: Tokenizer,
    broadcast_bytes: int,
    keep_cols: Sequence[str] = (),
) -> tuple[DataFrame, Callable[[_Batches], _Batches]]:
    """Return the texts joined with their non-broadcast word entries, and a batch encoder."""
    sc = docs.sparkSession.sparkContext
    tokenizer_bc = sc.broadcast(tokenizer.to_str())
    texts = docs.select(*alias_columns(key=row_key(), text=text_or_empty()), *keep_cols)
    word_table = staged(_build_word_table(texts, tokenizer_bc))
    is_frequent = _is_frequent_word(word_table, broadcast_bytes)
    frequent_bc = sc.broadcast(
        word_table.where(is_frequent).select("word", "ids").toArrow()
    )

    def encode_batches(batches: _Batches) -> _Batches:
        tokenizer = Tokenizer.from_str(tokenizer_bc.value)
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            pretokenized = _pretokenize(batch["text"])
            rare_entries = pa.Table.from_struct_array(batch["rare"].flatten())
            entries = [
                table.filter(pc.is_in(table["word"], pretokenized.words)).cast(
                    frequent_bc.value.schema
                )
                for table in (frequent_bc.value, rare_entries)
            ]
            ids = pretokenized.by_text(
                _lookup_token_ids(
                    pretokenized.words, pa.concat_tables(entries), tokenizer
                )
            )
            packed = [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
            doc_ids = batch["key"].field("doc_id")
            passthrough = {name: batch[name] for name in keep_cols}
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": ids, "packed": packed} | passthrough
            )

    return (
        _with_rare_entries(texts, frequent_bc, word_table.where(~is_frequent)),
        encode_batches,
    )


def _build_word_table(texts: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Return ``(word, count, ids)`` for each word that occurs more than once."""

    def count_words(batches: _Batches) -> _Batches:
        for batch in slice_batches(batches, "text", 2 * _BATCH_BYTES):
            texts, chunks, words = _pretokenize(batch["text"])
            weights = np.bincount(texts.values)[
                chunks.value_parent_indices().to_numpy()
            ]
            counts = np.bincount(chunks.values, weights).astype(np.int64)
            yield pa.record_batch({"word": words, "count": counts})

    @arrow_udf("array<int>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_bc.value)
        return (_encode_words(words, tokenizer) for words in batches)

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return counts.where("count > 1").withColumn("ids", encode_words("word"))


def _is_frequent_word(word_table: DataFrame, max_bytes: int) -> Column:
    """Return a predicate for the most frequent words whose measured size fits in ``max_bytes``."""
    frequency_bucket = length(F.bin("count"))
    entry_bytes = octet_length("word") + 4 * F.size("ids") + 8
    bucket_sizes = sorted(
        word_table.groupBy(frequency_bucket).agg(F.sum(entry_bytes)).collect(),
        reverse=True,
    )
    within_limit = np.cumsum([size for _, size in bucket_sizes]) <= max_bytes
    return frequency_bucket.isin(
        [bucket for (bucket, _), fits in zip(bucket_sizes, within_limit) if fits]
    )


def _with_rare_entries(
    texts: DataFrame, frequent_bc: Broadcast, rare_words: DataFrame
) -> DataFrame:
    """Add a ``rare`` column with the word table entries for each text's non-broadcast words."""
    if rare_words.isEmpty():
        empty_entries = array().cast("array<struct<word: string, ids: array<int>>>")
        return texts.withColumn("rare", empty_entries)

    def find_missing_words(batches: _Batches) -> _Batches:
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            pretokenized = _pretokenize(batch["text"])
            frequent_words = frequent_bc.value["word"]
            matched_words = frequent_words.filter(
                pc.is_in(frequent_words, pretokenized.words)
            ).combine_chunks()
            is_missing = pc.invert(pc.is_in(pretokenized.words, matched_words))
            offsets = np.append(0, np.cumsum(is_missing))
            word_lists = pretokenized.by_text(
                pa.ListArray.from_arrays(offsets, pretokenized.words.filter(is_missing))
            )
            keys = batch["key"].take(word_lists.value_parent_indices())
            yield pa.record_batch({"key": keys, "word": word_lists.flatten()})

    missing_words = texts.mapInArrow(
        find_missing_words, "key struct<doc_id: long, text_hash: long>, word string"
    )
    entries = collect_set(struct("word", "ids")).alias("rare")
    entries_by_key = missing_words.join(rare_words, "word").groupBy("key").agg(entries)
    return join_many_to_one(texts, entries_by_key, "key", "left")


def _build_decoder(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[_Batches], _Batches]:
    """Build a batch decoder using a broadcast id-to-piece table, bounded by the vocabulary size."""
    vocabulary = tokenizer.get_vocab()
    pieces_bc = spark.sparkContext.broadcast(
        pa.record_batch(
            {"id": pa.array(vocabulary.values(), pa.int32()), "piece": [*vocabulary]}
        )
    )

    def decode_batches(batches: _Batches) -> _Batches:
        for batch in slice_batches(batches, "ids", _BATCH_BYTES // 4):
            id_lists = batch["ids"]
            piece_indices = pc.index_in(id_lists.flatten(), pieces_bc.value["id"])
            cumulative_matches = np.append(0, np.cumsum(piece_indices.is_valid()))
            offsets = cumulative_matches[
                np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
            ]
            pieces = pieces_bc.value["piece"].take(piece_indices.drop_null())
            text = pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), " ")
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | {"text": text}
            )

    return decode_batches


def _pretokenize(texts: pa.Array) -> _PretokenizedTexts:
    chunk_indices, chunks = _dictionary_encode(pc.ascii_split_whitespace(texts))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(chunks), _TRAILING_PUNCTUATION_PATTERN, r" \1"
    )
    chunks = pc.if_else(
        pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN), normalized, chunks
    )
    return _PretokenizedTexts(
        chunk_indices, *_dictionary_encode(pc.split_pattern(chunks, " "))
    )


def _dictionary_encode(lists: pa.ListArray) -> tuple[pa.ListArray, pa.Array]:
    """Dictionary-encode the list values, returning the index lists and the dictionary."""
    encoded = lists.values.dictionary_encode()
    return pa.ListArray.from_arrays(lists.offsets, encoded.indices), encoded.dictionary


def _gather_lists(indices: pa.ListArray, lists: pa.ListArray) -> pa.ListArray:
    """For each list of indices, concatenate the lists at those indices."""
    gathered = lists.take(indices.values)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(indices.offsets), gathered.values
    )


def _lookup_token_ids(
    words: pa.Array, entries: pa.Table, tokenizer: Tokenizer
) -> pa.ListArray:
    """Look up each word's token ids. Unmatched words occur only once and are encoded on the fly."""
    unmatched_words = words.filter(
        pc.invert(pc.is_in(words, entries["word"].combine_chunks()))
    )
    all_words = pa.concat_arrays([unmatched_words, *entries["word"].chunks])
    ids = pa.concat_arrays(
        [
            _encode_words(unmatched_words, tokenizer),
            *entries["ids"].cast(_TOKEN_IDS_TYPE).chunks,
        ]
    )
    return ids.take(pc.index_in(words, all_words))


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    ids = [
        tokenizer.encode(word, add_special_tokens=False).ids
        for word in words.to_pylist()
    ]
    return pa.array(ids, _TOKEN_IDS_TYPE)
