"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage reads the previous stage's output, which is materialized before the stage starts. All
stages but the last preserve the input columns, including extra ones. Null text is treated as
empty, long texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fareledger.llm.corpus import read_table
from fareledger.llm.mixing import with_stored_position
from fareledger.llm.near_duplicates import drop_near_duplicates
from fareledger.llm.personal_data import redact_personal_data
from fareledger.llm.queries import quality_model, round_trip, standard_mix
from fareledger.sources.scratch import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier; duplicate rows are kept or dropped together."""
    return quality_model(docs, sf_dir).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group.

    Texts are compared by 5-word shingles. This drops fewer rows than the 2-word shingles of the
    near-duplicate report: a text is removed only if it shares long passages with another.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped."""
    return redact_personal_data(docs, length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times according to its source's weight.

    Rows are returned in mix order. Duplicate rows are ranked individually, and ties are broken by
    row hash, so the result is deterministic.
    """
    return standard_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with digests of the ids and the decoded text.

    ``position`` is the row's index in mix order; each occurrence of a repeated row gets its own.
    """
    return round_trip(with_stored_position(docs), keep=["position"])


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("pii", redact),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also hold ``labels``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
