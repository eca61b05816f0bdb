"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = """row key size node group count head ids spans score shard bucket hash queue weight kept
    n_bytes fingerprint rank data value""".split()

EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "İ ß ΟΔΟΣ 😀 é\x00\x1f z", "a\r\n\r\nb\n\n"]


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
    )
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


def random_text(seed, num_words, vocab_size=5000):
    """Generate a seeded string of space-separated random words."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=num_words)
    return " ".join(
        "".join("etaoinshrd"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def with_edge_case_rows(rows):
    """Append edge-case texts, a duplicate row, a duplicate ID and rows with null IDs."""
    edge_case_rows = [
        (9000 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_id_row = (rows[1][0], random_text("reused", 30))
    return [
        *rows,
        *edge_case_rows,
        rows[0],
        duplicate_id_row,
        (None, rows[0][1]),
        (None, None),
    ]


def sort_nulls_first(rows):
    """Sort tuples with nulls first, matching the order returned by ``values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
