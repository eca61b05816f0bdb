"""Queries that run each operator on a data directory and return a compact per-row report.

The directory contains ``documents``, ``labels`` and ``embeddings`` as Parquet. Large outputs are
reported as SHA-256 digests; call the operators directly to get the texts, spans and ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from fareledger.functions.columns import alias_columns
from fareledger.llm import byte_tokens, tokens
from fareledger.llm.corpus import doc_id, read_table
from fareledger.llm.filter_audit import audit_filters, text_filters
from fareledger.llm.licenses import distinct_labels, scan_licenses
from fareledger.llm.mixing import MixResult, assign_cyclic_weights, mix_sources
from fareledger.llm.near_duplicates import MinHashConfig, find_duplicate_groups
from fareledger.llm.neighbours import build_index
from fareledger.llm.personal_data import REGEX_KINDS, LEARNED, find_personal_data
from fareledger.llm.quality import MIN_SCORE, QualityModel, fit_quality_model
from fareledger.llm.repeats import remove_repeated_passages
from fareledger.llm.sharding import write_shards
from fareledger.sources.scratch import new_scratch_path

# License phrases that are also counted separately in the report.
BASE_PHRASES = ("mit license", "apache license", "general public license")

SOURCE_WEIGHTS = (1, 2, 3)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=2)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with the count and word positions of ``BASE_PHRASES``."""
    scans = scan_licenses(read_table(spark, data_dir, "documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_PHRASES)
    )
    return scans.select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base=size(base_findings).cast("long"),
            first_word=array_min(base_findings["word"]),
            last_word=array_max(base_findings["word"]),
            base_labels=array_join(distinct_labels(base_findings), ","),
            labels=array_join("labels", ","),
        ),
        "score",
        "terms",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with regex and learned span counts."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in REGEX_KINDS
        ],
        sha2(format_spans(filter_spans(*REGEX_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(LEARNED)).cast("long").alias("n_learned"),
    )


def shard_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards to the new directory ``out_dir`` and return each one's shard."""
    docs = read_table(spark, data_dir, "documents")
    sharded = write_shards(docs, out_dir or new_scratch_path(spark, "shards"))
    return sharded.select("doc_id", "n_bytes", "shard", "shard_depth", "shard_bytes")


def is_held_out() -> Column:
    """Flag the 20% of ids whose labels are held out as the classifier's test set."""
    return crc32(doc_id().cast("string")) % 5 == 0


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality classifier on the labels in ``data_dir``, excluding the held-out set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.where(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_model(docs, data_dir).score()
    scored = docs.select(
        *alias_columns(doc_id=doc_id(), held_out=is_held_out(), score=score)
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def standard_mix(docs: DataFrame) -> MixResult:
    """Mix sources to the corpus's total word count, assigning weights 1, 2 and 3 round-robin."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix takes from each document, with its source's target."""
    return standard_mix(read_table(spark, data_dir, "documents")).allotments()


def round_trip(
    docs: DataFrame, tokenizer_path: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode and decode each row, returning its token count, packed ids, and id and text digests."""
    return tokens.encode_and_decode(
        docs, tokens.load_tokenizer(tokenizer_path), keep
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        *alias_columns(
            ids_sha256=sha2("packed", 256), decoded_sha256=sha2("text", 256)
        ),
        "packed",
        *keep,
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return round_trip(read_table(spark, data_dir, "documents"), tokenizer_path).drop(
        "packed"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, with a digest of the remainder."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        *alias_columns(
            n_removed=col("n_bytes") - length("kept"),
            n_spans=size("spans").cast("long"),
            kept_sha256=sha2("kept", 256),
        ),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.where(col("vec_id") % 20 == 0), k=20)


def byte_token_digests(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return byte_tokens.encode_and_decode(
        docs, byte_tokens.load_ranks(ranks_path)
    ).select(
        "doc_id",
        (length("packed") / 4).cast("long").alias("n_tokens"),
        *alias_columns(
            ids_sha256=sha2("packed", 256), decoded_sha256=sha2("decoded", 256)
        ),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what five filters remove at each step of all 120 filter orderings.

    A drops short texts, B repetitive texts, C uppercase-heavy texts, D texts with symbols, and E
    exact duplicates.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(
        docs, dict(zip("ABCD", text_filters().values())), "E", labels
    ).steps()
