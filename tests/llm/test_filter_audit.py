"""Test filter lattice counts against a brute-force run of every filter permutation."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from fareledger.llm.filter_audit import FilterLattice, audit_filters, text_filters
from fareledger.llm.queries import filter_interactions
from tests.llm.corpora import documents, random_text, with_edge_case_rows
from tests.support import assert_dataframe_rows, values

LABELS = "doc_id long, quality int, toxic int"


def get_failed_filters(row, min_id_by_text):
    text = row["text"] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": row["doc_id"] is not None and min_id_by_text[text] < row["doc_id"],
    }
    return {name for name, failed in checks.items() if failed}


def brute_force_filter_audit(docs, labels):
    min_id_by_text = defaultdict(lambda: math.inf)
    docs_by_source = defaultdict(list)
    for row in docs:
        if row["doc_id"] is not None:
            min_id_by_text[row["text"] or ""] = min(
                min_id_by_text[row["text"] or ""], row["doc_id"]
            )
    for row in docs:
        docs_by_source[row["source"] or ""].append(
            (row["doc_id"], get_failed_filters(row, min_id_by_text))
        )
    positive_id_sets = [
        {r["doc_id"] for r in labels if r[x] == 1} - {None}
        for x in ("quality", "toxic")
    ]

    for source, source_docs in docs_by_source.items():
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = source_docs
            for step, name in enumerate(order, start=1):
                failing_ids = [
                    doc_id for doc_id, failed in source_docs if name in failed
                ]
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                unique_count = sum(failed == {name} for _, failed in source_docs)
                removed_per_label = [
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in positive_id_sets
                ]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failing_ids) - len(removed_ids),
                    unique_count,
                    *removed_per_label,
                )
                steps.append((name, (source, "".join(order), step, *counts)))
                shapley[name] += len(removed_ids)
        yield from ((*row, shapley[name]) for name, row in steps)


def run_five_filter_audit(docs_df, labels_df):
    return audit_filters(
        docs_df, dict(zip("ABCD", text_filters().values())), "E", labels_df
    )


def test_matches_brute_force_on_sample_corpus(spark, medium_data):
    tables = [
        pq.read_table(f"{medium_data}/{t}.parquet") for t in ("documents", "labels")
    ]
    expected = brute_force_filter_audit(*[table.to_pylist() for table in tables])
    result_df = filter_interactions(spark, medium_data)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert_dataframe_rows(result_df, expected)


def test_matches_brute_force_on_boundary_values_and_edge_cases(crowded):
    rng = random.Random(2)
    distinct_words = [f"w{n}" for n in range(200)]
    texts = [
        "\v".join(distinct_words),
        " ".join(distinct_words[1:]),
        "\xa0".join(distinct_words),
        random_text(1, 300_000),
    ]
    texts += [
        " ".join(distinct_words[:100] * 2),
        " ".join(distinct_words[:100] * 2 + ["w0"]),
        "a A a A",
    ]
    texts += [
        "A" + "😀" * 49,
        "A" + "😀" * 48,
        "É" * 9,
        *"#$%&*|",
        *["HOT HOT HOT |"] * 30,
    ]
    rows = [(*row, rng.choice(["a", "b", "", None])) for row in enumerate(texts * 2)]
    docs_df = documents(crowded, with_edge_case_rows(rows)).withColumn(
        "failed", lit("extra")
    )
    label_values = [0, 1, None]
    label_rows = [
        (n, rng.choice(label_values), rng.choice(label_values))
        for n in [None, *range(120)] * 2
    ]
    labels_df = crowded.createDataFrame(label_rows, LABELS)
    expected = brute_force_filter_audit(
        docs_df.toArrow().to_pylist(), labels_df.toArrow().to_pylist()
    )
    assert_dataframe_rows(run_five_filter_audit(docs_df, labels_df).steps(), expected)


def test_empty_input_returns_no_steps(spark):
    assert (
        run_five_filter_audit(documents(spark, []), spark.createDataFrame([], LABELS))
        .steps()
        .isEmpty()
    )


def test_shapley_values_split_credit_equally_without_enumerating_permutations(spark):
    divisors = range(2, 11)
    docs_df = documents(spark, [(n, "", "web") for n in range(1, 61)])
    audit = audit_filters(
        docs_df, {f"by{d:02}": col("doc_id") % d == 0 for d in divisors}
    )
    expected_shapley = [
        sum(1 / sum(n % other == 0 for other in divisors) for n in range(d, 61, d))
        for d in divisors
    ]
    assert [value for *_, value in values(audit.shapley_values())] == pytest.approx(
        expected_shapley
    )

    steps_df = audit.steps([["by04", "by02"]], ">")
    assert values(steps_df, "filter_order", "step", "kept", "removed", "redundant") == [
        ("by04>by02", 1, 45, 15, 0),
        ("by04>by02", 2, 30, 15, 15),
    ]
    with pytest.raises(ValueError, match="at most"):
        audit.steps()


def test_path_counts_match_number_of_permutations_per_edge():
    lattice = FilterLattice("ABCD")
    edge_counts = Counter(
        (s["applied"], s["filter"]) for s in lattice.steps(permutations("ABCD"), "")
    )
    assert {
        (e["applied"], e["filter"]): e["orders"] for e in lattice.edges()
    } == edge_counts
