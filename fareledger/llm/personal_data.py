"""Detect and redact PII by bootstrapped contextual extraction, using only DataFrame operations.

Email addresses, IP addresses, card numbers and phone numbers are detected by regex, and credentials
by their assignment to a name such as "password". These matches are the seeds. The one or two words
before a seed form a context pattern. Patterns and the identifier-like values that follow them form
a graph, in which confidence propagates from known values to their patterns and on to unknown values
until no new ones are found. For example, given enough occurrences of "call me on +1 ...", a local
number after "call me on" is also detected and may in turn yield new patterns.

Null text is treated as empty. Texts of any length are scanned in full, in linear time. Rows with
the same id and text get the same spans, a null id is treated like any other id, and duplicate
values count once as evidence. Empty input gives an empty result, and other columns are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    forall,
    inline,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from fareledger.functions.columns import alias_columns, make_struct
from fareledger.llm.corpus import evaluate_once, nest_row, row_key, text_or_empty
from fareledger.operators.scale.joins import broadcast_if_small, join_many_to_one
from fareledger.sources.scratch import staged

CREDENTIAL, LEARNED = "credential", "identifier"
REGEX_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*REGEX_KINDS, CREDENTIAL, LEARNED)

# Matches the assignment before a credential. "Secret" and "token" also occur in prose, so a
# lowercase word that follows one of them and a colon is not treated as a credential.
_CREDENTIAL_ASSIGNMENT_PATTERN = (
    r"(?i:passw(?:or)?d|(?:api|access)[ _-]?key|(?:secret|token)(?!(?-i:: \p{Ll}++\p{P}*+(?!\S))))"
    r"""["']?[ \t]*+[=:][ \t]*+["']?+"""
)

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long runs.
_REGEX_BY_KIND = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Match up to the closing quote if there is one, otherwise up to the next whitespace.
    CREDENTIAL: _CREDENTIAL_ASSIGNMENT_PATTERN
    + r"""(?:(?<=")[^"\n]*+(?=")|(?<=')[^'\n]*+(?=')|\S++)""",
    # Match groups of digits, or a token that contains a digit or an at sign.
    LEARNED: (
        r"(?<![\w@.+/-])"
        r"(?:(?:\([0-9]++\) ?)?[0-9]++(?:[ .-][0-9]++)*+|(?=[A-Za-z._+/-]*+[0-9@])[\w@])"
        r"(?:[.+/-]?[\w@])*+"
    ),
}
_OCTET_PATTERN = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
_MIN_IDENTIFIER_LENGTH = 6

_CONTEXT_WORD_PATTERN = r"[\p{L}\p{N}]++"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]++"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern.

    A pattern needs at least ``min_support`` distinct known values and a mean confidence of at least
    ``min_confidence`` over all its values. At least ``min_selectivity`` of its occurrences in the
    corpus must be followed by a candidate value, which excludes common words like "the".
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_selectivity: float = 0.2


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Detect PII and return ``(doc_id, spans)`` for every row.

    A span is ``(kind, start, end, confidence)``, with code point offsets and an exclusive end. Spans
    are sorted in ``PII_KINDS`` order, then by start. Seeds have confidence 1, and seeds of different
    kinds may overlap; a learned span never overlaps another span.
    """
    kind_order = _kind_order().alias("place")
    sorted_spans = sort_array(
        collect_list(struct(kind_order, "kind", "start", "end", "confidence"))
    )
    spans = transform(sorted_spans, lambda span: span.dropFields("place"))
    spans_by_key = staged(
        _find_pii_spans(docs, config).groupBy("key").agg(spans.alias("spans"))
    )
    joined = docs.select(row_key().alias("key")).join(
        broadcast_if_small(spans_by_key), "key", "left"
    )
    return joined.select("key.doc_id", coalesce("spans", array()).alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans share one placeholder. Texts without spans, including nulls, are unchanged. If
    ``length_column`` exists, it is updated with each redacted text's length in code points.
    """
    span_window = Window.partitionBy("key").orderBy(
        "first_byte", desc("end_byte"), _kind_order()
    )
    prev_max_end = F.max("end_byte").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _find_pii_spans(docs, config).withColumn(
        "covered", coalesce(prev_max_end, lit(0))
    )
    redaction = when(
        col("first_byte") >= col("covered"), struct("covered", "first_byte", "kind")
    )
    edits = spans.groupBy("key").agg(
        *alias_columns(cuts=sort_array(collect_list(redaction)), tail=F.max("end_byte"))
    )

    # Slice by byte offset, since locating a code point offset requires scanning the text.
    def apply_redactions(text_bytes: Column) -> Column:
        def render_segment(edit: Column) -> Column:
            prefix = substring(
                text_bytes, edit["covered"] + 1, edit["first_byte"] - edit["covered"]
            )
            return concat(
                prefix.cast("string"), lit("["), upper(edit["kind"]), lit("]")
            )

        tail = substring(text_bytes, col("tail") + 1, F.length(text_bytes)).cast(
            "string"
        )
        return concat_ws("", transform("cuts", render_segment), tail)

    joined = nest_row(docs, key=row_key()).join(
        broadcast_if_small(staged(edits)), "key", "left"
    )
    original = col("row.text").cast("string")
    redacted = when(col("cuts").isNull(), original).otherwise(
        evaluate_once(original.cast("binary"), apply_redactions)
    )
    joined = joined.withColumn("new", redacted)
    row = col("row").withField("text", col("new"))
    if length_column in docs.columns:
        length = when(col("cuts").isNotNull(), F.length("new"))
        row = row.withField(length_column, coalesce(length, col("row")[length_column]))
    return joined.select(row.alias("row")).select("row.*")


def _kind_order() -> Column:
    return array_position(lit(list(PII_KINDS)), col("kind"))


def _find_pii_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the mentions classified as PII, with their confidence."""
    texts = docs.select(*alias_columns(key=row_key(), text=text_or_empty()))
    mentions = staged(_extract_mentions(texts))
    known_values = _propagate_confidence(
        staged(_build_pattern_graph(texts, mentions, config)), config
    )
    learned = mentions.where("not seed").join(broadcast_if_small(known_values), "value")
    return (
        mentions.where("seed").withColumn("confidence", lit(1.0)).unionByName(learned)
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract seeds and candidate identifiers that overlap no seed, with offsets and patterns."""
    text = col("text")
    format_matches = when(
        text.rlike("[0-9@]"), concat(*map(_find_regex_matches, (*REGEX_KINDS, LEARNED)))
    )
    credential_matches = when(
        text.contains("=") | text.contains(":"), _find_regex_matches(CREDENTIAL)
    )
    all_matches = concat(
        *[expr.otherwise(array()) for expr in (format_matches, credential_matches)]
    )
    matches = texts.select("key", inline(all_matches)).distinct()
    kind_window = Window.partitionBy("key", "kind").orderBy("place")
    end_offsets = {
        "end": F.sum("chars").over(kind_window),
        "end_byte": F.sum("bytes").over(kind_window),
    }
    mentions = (
        matches.repartition("key").withColumns(end_offsets).where(_is_valid_match())
    )
    words = _extract_context_words(col("before"))
    mentions = mentions.select(
        "key",
        "kind",
        "value",
        "end",
        "end_byte",
        *alias_columns(
            start=col("end") - F.length("value"),
            first_byte=col("end_byte") - octet_length("value"),
            seed=col("kind") != LEARNED,
            patterns=_hash_context_patterns(
                *(try_element_at(words, lit(index)) for index in (-2, -1))
            ),
        ),
    )

    forward_window = Window.partitionBy("key").orderBy("start")
    reverse_window = Window.partitionBy("key").orderBy(desc("start"))
    overlaps_prev_seed = F.max(when(col("seed"), col("end"))).over(
        forward_window
    ) > col("start")
    overlaps_next_seed = F.min(when(col("seed"), col("start"))).over(
        reverse_window
    ) < col("end")
    is_disjoint = ~coalesce(overlaps_prev_seed | overlaps_next_seed, lit(False))
    return (
        mentions.withColumn("apart", is_disjoint).where("seed or apart").drop("apart")
    )


def _find_regex_matches(kind: str) -> Column:
    """Return the leftmost regex matches for ``kind``, with end offsets relative to the previous one."""

    def build_match(value: Column, index: Column, gap: Column) -> Column:
        if kind == CREDENTIAL:
            gap = concat(gap, regexp_extract(value, _CREDENTIAL_ASSIGNMENT_PATTERN, 0))
            value = regexp_replace(value, f"^{_CREDENTIAL_ASSIGNMENT_PATTERN}", "")
        return make_struct(
            kind=lit(kind),
            place=index,
            value=value,
            before=_last_two_words(gap),
            chars=F.length(gap) + F.length(value),
            bytes=octet_length(gap) + octet_length(value),
        )

    def build_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split("text", _REGEX_BY_KIND[kind]))
        return evaluate_once(
            gaps,
            lambda gaps: transform(values, lambda v, i: build_match(v, i, gaps[i])),
        )

    return evaluate_once(
        regexp_extract_all("text", lit(_REGEX_BY_KIND[kind]), 0), build_matches
    )


def _last_two_words(text: Column) -> Column:
    """Return the last two words, searching backward from the end with no distance limit."""
    reversed_words = array_remove(split(reverse(text), _WORD_SEPARATOR_PATTERN, 4), "")
    return reverse(array_join(F.slice(reversed_words, 1, 2), " "))


def _is_valid_match() -> Column:
    kind, value = col("kind"), col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    return (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda octet: octet.rlike(_OCTET_PATTERN)),
        )
        .when(kind == "card", F.length(digits).between(16, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(kind == LEARNED, F.length(value) >= _MIN_IDENTIFIER_LENGTH)
        .otherwise(value != "")
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(
        regexp_extract_all(reverse(digits), lit("."), 0), weight_digit
    )
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0


def _extract_context_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_CONTEXT_WORD_PATTERN), 0)


def _hash_context_patterns(prev_word: Column, word: Column) -> Column:
    """Hash the unigram and bigram ending in ``word``. A hash is null if any of its words is null."""
    return array(
        when(word.isNotNull(), xxhash64(word)),
        when(prev_word.isNotNull() & word.isNotNull(), xxhash64(prev_word, word)),
    )


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return ``(pattern, value, seed)`` edges for patterns with enough support and selectivity."""
    pattern_mentions = mentions.select(
        explode(array_compact("patterns")).alias("pattern"), "value", "seed"
    )
    edges = pattern_mentions.groupBy("pattern", "value").agg(
        *alias_columns(seed=F.max("seed"), uses=count("*"))
    )
    patterns = edges.groupBy("pattern").agg(
        *alias_columns(strings=count("*"), filled=F.sum("uses"))
    )
    patterns = staged(patterns.where(col("strings") >= config.min_support))

    words = texts.select(_extract_context_words(col("text")).alias("word"))
    prev_words = array_prepend("word", lit(None).cast("string")).alias("earlier")
    ngrams = words.select(inline(arrays_zip(prev_words, "word")))
    ngrams = ngrams.select(
        explode(_hash_context_patterns(col("earlier"), col("word"))).alias("pattern")
    )
    grouped = ngrams.join(broadcast_if_small(patterns), "pattern").groupBy(
        "pattern", "filled"
    )
    selective_patterns = grouped.count().where(
        col("filled") >= config.min_selectivity * col("count")
    )
    return join_many_to_one(
        edges.drop("uses"), selective_patterns.select("pattern"), "pattern"
    )


def _propagate_confidence(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return ``(value, confidence)`` for the seeds and all values reachable via trusted patterns.

    A value takes the confidence of its best pattern, and a pattern scores below the mean of its
    values. Confidence therefore decays with distance from the seeds, which limits semantic drift.
    """
    seeds = edges.where("seed").select("value", lit(1.0).alias("confidence"))
    known_values = seeds.distinct()
    prev_count, known_count = 0, known_values.count()
    while known_count > prev_count:
        by_pattern = join_many_to_one(edges, known_values, "value", "left").groupBy(
            "pattern"
        )
        smoothed_mean = F.sum("confidence") / (count("*") + 1)
        trusted_patterns = by_pattern.agg(
            *alias_columns(support=count("confidence"), confidence=smoothed_mean)
        ).where(
            (col("support") >= config.min_support)
            & (col("confidence") >= config.min_confidence)
        )
        propagated = join_many_to_one(edges, trusted_patterns, "pattern").select(
            "value", "confidence"
        )
        max_confidence = F.max("confidence").alias("confidence")
        known_values = staged(
            propagated.unionByName(seeds).groupBy("value").agg(max_confidence)
        )
        prev_count = known_count
        known_count = known_values.count()
    return known_values
