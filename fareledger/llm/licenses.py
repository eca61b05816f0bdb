"""License detection: a single Aho-Corasick pass finds notice phrases and SPDX tags in each text.

Texts are tokenized into words (runs of digits, letters and non-ASCII characters, with A-Z
lowercased), so phrases match across line breaks, punctuation and comment markers. The scan does
not require a shuffle.
"""

from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_sort,
    arrow_udf,
    col,
    flatten,
    get,
    lit,
    when,
)

from fareledger.functions.columns import alias_columns
from fareledger.llm.corpus import doc_id, text_or_empty
from fareledger.llm.hashing import iter_utf8_bytes
from fareledger.llm.license_terms import (
    LICENSE_CATEGORIES,
    evaluate_spdx_expression,
    lookup_grant,
)

# Maps common license notice phrases to their license family.
LICENSE_NOTICES = {
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "general public license": "gpl",
    "general public licence": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "free and unencumbered software released into the public domain": "unlicense",
    "cc0 1 0": "cc0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "business source license": "busl",
}
_SPDX_TAG = "spdx license identifier"

# Confidence that a text is licensed, given a single finding of each type.
_TAG_EVIDENCE, _NOTICE_EVIDENCE = 0.95, 0.8

_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_SCAN_SCHEMA = (
    "n_words long, findings array<struct<"
    "phrase: string, word: long, labels: array<string>, strictness: int, nested: boolean>>"
)
_FINDING_TYPE = pa.struct(
    {
        "phrase": pa.string(),
        "word": pa.int64(),
        "labels": pa.list_(pa.string()),
        "strictness": pa.int32(),
        "nested": pa.bool_(),
    }
)


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = LICENSE_NOTICES
) -> DataFrame:
    """Return ``(doc_id, n_words, findings, labels, terms, score)`` for each row.

    ``findings`` lists every phrase or tag match with the zero-based index of its first word.
    ``labels`` holds the detected license families, sorted. ``terms`` is the most restrictive
    category after evaluating each tag's expression; a malformed expression counts as ``unknown``. A
    phrase ``nested`` in a longer one keeps its label, but only the longer one affects ``terms``.
    ``score`` is the confidence, from 0 to 1, that any license applies.

    Null or empty text yields no findings, null terms and a score of 0. Texts are never truncated.
    Rows are scanned independently, regardless of id, and extra columns are ignored.
    """

    @arrow_udf(_SCAN_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for phrase in (*notices, _SPDX_TAG):
            automaton.add_word(
                _normalize_and_pad(phrase.encode()),
                (phrase, len(_split_words(phrase.encode()))),
            )
        automaton.make_automaton()
        scan_type = pa.struct(
            {"n_words": pa.int64(), "findings": pa.list_(_FINDING_TYPE)}
        )
        for texts in batches:
            yield pa.array(
                [
                    _scan_text(text, automaton, notices)
                    for text in iter_utf8_bytes(texts)
                ],
                scan_type,
            )

    scans = docs.select(
        *alias_columns(doc_id=doc_id(), scan=scan(text_or_empty()))
    ).select("doc_id", "scan.*")
    top_level_findings = F.filter("findings", lambda finding: ~finding["nested"])
    return scans.withColumns(
        {
            "labels": distinct_labels(col("findings")),
            "terms": get(
                lit(list(LICENSE_CATEGORIES)),
                array_max(top_level_findings["strictness"]),
            ),
            "score": 1 - aggregate(top_level_findings, lit(1.0), _reduce_uncertainty),
        }
    )


def distinct_labels(findings: Column) -> Column:
    """Return the sorted, distinct labels from an array of findings."""
    return array_sort(array_distinct(flatten(findings["labels"])))


def _reduce_uncertainty(doubt: Column, finding: Column) -> Column:
    confidence = when(finding["phrase"] == _SPDX_TAG, _TAG_EVIDENCE).otherwise(
        _NOTICE_EVIDENCE
    )
    return doubt * (1 - confidence)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _normalize_and_pad(text: bytes) -> str:
    """Normalize the text and surround each word with single spaces so only whole words match."""
    return b" ".join([b"", *_split_words(text), b""]).decode("latin-1")


def _scan_text(
    text: bytes, automaton: ahocorasick.Automaton, notices: Mapping[str, str]
) -> tuple:
    normalized = _normalize_and_pad(text)
    matches, word_count, prev_offset = [], 0, 0
    for end_offset, (phrase, phrase_word_count) in automaton.iter(normalized):
        word_count += normalized.count(" ", prev_offset, end_offset)
        prev_offset = end_offset
        matches.append((word_count - phrase_word_count, word_count, phrase))
    matches.sort(key=lambda match: (match[0], -match[1]))

    expressions = _iter_line_remainders(
        text, [end_word for _, end_word, phrase in matches if phrase == _SPDX_TAG]
    )
    findings, max_end_word = [], 0
    for start_word, end_word, phrase in matches:
        grant = (
            evaluate_spdx_expression(next(expressions))
            if phrase == _SPDX_TAG
            else lookup_grant(notices[phrase])
        )
        labels, strictness = grant or lookup_grant("other")
        findings.append(
            (phrase, start_word, sorted(labels), strictness, end_word <= max_end_word)
        )
        max_end_word = max(max_end_word, end_word)
    return normalized.count(" ") - 1, findings


def _iter_line_remainders(text: bytes, word_counts: list[int]) -> Iterator[str]:
    """Yield the rest of the line after each ascending word count, stopping at the next count."""
    is_word_byte = np.frombuffer(
        text.translate(_NORMALIZATION_TABLE) + b" ", np.uint8
    ) != ord(" ")
    starts = (
        np.flatnonzero(is_word_byte[:-1] & ~is_word_byte[1:])[np.array(word_counts) - 1]
        + 1
    )
    for start, stop in zip(starts, [*starts[1:], len(text)]):
        yield text[start:stop].partition(b"\n")[0].lstrip(b" \t:=\"'").decode(
            errors="replace"
        )
