"""Test PII seed detection against reference regexes, and bootstrapping on a synthetic corpus.

All addresses, numbers and identifiers here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import get, inline, lit

from fareledger.llm.corpus import read_table
from fareledger.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from fareledger.llm.queries import personal_data_report
from tests.llm.corpora import (
    documents,
    sort_nulls_first,
    random_text,
    with_edge_case_rows,
)
from tests.support import values

CARD = "4111 1111-1111 1111"
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def brute_force_pii_report(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    counts = [sum(span[0] == kind for span in spans) for kind in PII_PATTERNS]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_seeds_match_reference_regexes(spark, medium_data, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"a@.._+- (é😀\n",
        "1",
        "25",
        "256",
        "007.",
        "1.2.",
        "@b.c",
        "+49 30",
        "1234",
        CARD,
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        f"{random_text(1, 200_000)} a@b.c",
        "é a@b.c " * 20_000,
    ]
    sample_rows = (
        read_table(spark, medium_data, "documents").select("doc_id", "text").collect()
    )
    rows = with_edge_case_rows([*enumerate(texts, start=-1000), *sample_rows])
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = personal_data_report(spark, str(tmp_path)).drop("spans", "n_learned")
    assert values(report_df) == sort_nulls_first(
        brute_force_pii_report(*row) for row in rows
    )


def test_long_repetitive_text_does_not_hang_or_overflow(spark):
    prefixes = [unit * 300_000 for unit in ("aaa", "777", "1 ", "1.", "a-", "+1")]
    docs = documents(
        spark, [(n, f"{prefix}x a@b.c") for n, prefix in enumerate(prefixes)]
    )
    pii_df = find_personal_data(docs)
    assert values(pii_df, get("spans", 0).start) == sorted(
        (len(prefix) + 2,) for prefix in prefixes
    )


def make_bootstrap_corpus():
    """Build a corpus that takes two bootstrap iterations to learn its context patterns.

    "ring" is learned from phone number seeds, then "pager" from the local numbers that follow
    "ring". "the" is not selective enough to be learned.
    """
    local_numbers = [f"555-010{n}" for n in range(5)]
    texts = [f"{random_text(n, 9)} ring +1 202 555 01{n:02} today" for n in range(30)]
    texts += [
        f"{random_text(number, 9)} {cue} {number}"
        for number in local_numbers
        for cue in ("ring", "pager:")
    ]
    texts += [f"the user{n}@example.org and" + " the rest" * 20 for n in range(30)]
    texts += [f"my Pager{' ' * 200}AB-77123.", "the 1999-2004 period", "order 555-0199"]
    return list(enumerate(texts))


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_bootstrapping_learns_new_identifiers_from_seeds(request, session):
    rows = make_bootstrap_corpus()
    pii_df = find_personal_data(documents(request.getfixturevalue(session), rows))
    spans = (
        pii_df.select("doc_id", inline("spans")).where("kind = 'identifier'").collect()
    )
    learned = {
        rows[span.doc_id][1][span.start : span.end]: span.confidence for span in spans
    }
    assert sorted(learned) == [*(f"555-010{n}" for n in range(5)), "AB-77123"]
    assert 0.5 <= learned["AB-77123"] < learned["555-0100"] < 1


def reference_bootstrap(texts, config):
    """Return the confidence of each learned identifier. Assumes only identifiers contain digits."""
    ngram_counts = Counter()
    match_counts = Counter()
    values_by_pattern = defaultdict(set)
    for text in texts:
        words = re.findall("[a-z0-9]+", text)
        ngram_counts.update([*zip(words), *pairwise(words)])
        for previous_word, word, value in re.findall(r"(\w+) (\w+) (\S*\d\S*)", text):
            for pattern in ((word,), (previous_word, word)):
                match_counts[pattern] += 1
                values_by_pattern[pattern].add(value)
    graph = [
        values_by_pattern[p]
        for p in values_by_pattern
        if match_counts[p] >= config.min_selectivity * ngram_counts[p]
    ]
    known, previous_known = {
        value: 1 for matches in graph for value in matches if "@" in value
    }, {}
    while len(known) > len(previous_known):
        previous_known = dict(known)
        for matches in graph:
            support_scores = [
                previous_known[value] for value in matches if value in previous_known
            ]
            confidence = sum(support_scores) / (len(matches) + 1)
            if (
                len(support_scores) >= config.min_support
                and confidence >= config.min_confidence
            ):
                known |= {
                    value: max(confidence, known.get(value, 0)) for value in matches
                }
    return {
        value: confidence for value, confidence in known.items() if "@" not in value
    }


def test_confidence_propagation_matches_reference_bootstrap(spark):
    rng = random.Random(2)
    config = BootstrapConfig(min_confidence=0.31)
    identifiers = [f"user{n}@example.org" if n < 12 else f"id{n:05}" for n in range(45)]
    cues = "mail ring pager badge desk room lot bay".split()
    texts = [
        f"{rng.choice(['my', 'our', 'a'])} {cue} {value} today"
        for i, cue in enumerate(cues)
        for value in rng.choices(identifiers[4 * i : 4 * i + 14], k=40)
    ]
    texts += [
        f"in the {value}" + " in the end" * 9
        for value in (*identifiers[:12], identifiers[-1])
    ]
    pii_df = find_personal_data(documents(spark, enumerate(texts)), config)
    spans = (
        pii_df.select("doc_id", inline("spans")).where("kind = 'identifier'").collect()
    )
    learned = {
        texts[span.doc_id][span.start : span.end]: span.confidence for span in spans
    }
    assert learned == pytest.approx(reference_bootstrap(texts, config))
    assert identifiers[24] in learned and identifiers[-1] not in learned


def test_credential_assignments_are_redacted_and_seed_new_patterns(spark):
    rows = [(n, f'{random_text(n, 9)} API_KEY = "made-up-{n}"') for n in range(6)]
    cases = {
        "db Password=x9x9x9x9 here": "db Password=[CREDENTIAL] here",
        "my api key made-up-77, then": "my api key [IDENTIFIER], then",
        "token: a1@example.org": "token: [EMAIL]",
        "password: Tr0ub4dor&3xyz!more and": "password: [CREDENTIAL] and",
        "password=CorrectHorseBattery": "password=[CREDENTIAL]",
        "passwd = ab": "passwd = [CREDENTIAL]",
        '{"secret": "two words", "token": ""}': '{"secret": "[CREDENTIAL]", "token": ""}',
        "the secret: patience": "the secret: patience",
        "commit 0a1b2c3d4e5f": "commit 0a1b2c3d4e5f",
    }
    docs = documents(spark, rows + list(enumerate(cases, start=10)))
    redacted_rows = values(
        redact_personal_data(docs).where("doc_id >= 10"), "doc_id", "text"
    )
    assert redacted_rows == list(enumerate(cases.values(), start=10))


def test_redaction_replaces_spans_and_preserves_other_data(spark):
    rows = [
        (1, "é a@b.c, 😀 10.0.0.1!"),
        (1, "reused id"),
        (2, f"+1 10.20.30.40 and {CARD}"),
    ]
    rows += [(3, None), rows[0], (None, "x@y.z")]
    docs = documents(spark, rows).withColumn("n_chars", lit(-1))
    redacted_df = redact_personal_data(docs, length_column="n_chars")
    assert redacted_df.dtypes == docs.dtypes
    assert values(redacted_df, "doc_id", "text", "n_chars", "key") == [
        (None, "[EMAIL]", 7, "extra"),
        (1, "reused id", -1, "extra"),
        *[(1, "é [EMAIL], 😀 [IP]!", 18, "extra")] * 2,
        (2, "[PHONE] and [CARD]", 18, "extra"),
        (3, None, -1, "extra"),
    ]


def test_empty_table_has_no_spans(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
