"""Tests for secret scanning. All credentials in this module are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from tallywalk.llm.queries import secret_findings
from tallywalk.llm.secret_scan import (
    NARROW_ENCODINGS,
    WIDE_ENCODINGS,
    find_secrets,
    add_randomness_tests,
    filter_not_rejected,
)
from tests.helpers import assert_same_rows, frame, collect_rows, write_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    deduplicate_by_id,
    documents,
    make_edge_case_documents,
    load_sample_documents,
)

ENCODINGS = NARROW_ENCODINGS | WIDE_ENCODINGS
BASE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def brute_force_secret_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in spans)
    return (
        doc_id,
        counts[0],
        counts[1],
        counts[2],
        hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest(),
    )


def test_pattern_findings_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_key",
        "PassWd",
        "toKenK",
        "=",
        " = '",
        '": "',
        " ",
        "😀",
        "\n",
        "AKIA",
        "Z7" * 4,
        "0a1b2c" * 2,
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(1000, 1300)
    ]
    rows += [
        (2000, "token=token = abcdefg"),
        (2001, "secret=" + "ab" * 12),
        (2002, "passwd:abcdef " * 20_000),
    ]
    rows += load_sample_documents() + make_edge_case_documents()
    write_table(tmp_path / "documents.parquet", rows, DOCUMENT_SCHEMA)
    findings = collect_rows(secret_findings(spark, str(tmp_path)))
    assert_same_rows(
        [row[:5] for row in findings],
        [
            brute_force_secret_scan(*document)
            for document in deduplicate_by_id(rows).items()
        ],
    )
    for *_, digest, spans in findings:
        base_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("random")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == digest


def test_assignment_span_covers_keyword_and_value(spark):
    findings_df = find_secrets(
        documents(spark, [(1, "é Token = 'abcdef' and secret=short")])
    )
    assert collect_rows(findings_df.select("kind", "start", "secret_start", "end")) == [
        ("assign", 2, 11, 17)
    ]


def test_detects_random_keys_and_ignores_long_words(spark):
    rng = random.Random(1)
    lengths = [length for length in (32, 44, 90) for _ in range(9)]
    keys = [
        "".join(rng.choices(ENCODINGS[name], k=length))
        for name in ENCODINGS
        for length in lengths
    ]
    words = [
        "internationalisations",
        "AbstractSingletonProxyFactoryBean",
        "DONAUDAMPFSCHIFFFAHRT",
        "x1" * 15,
        "-" * 40,
    ]
    words += [
        "some_rather_long_identifier_v2",
        "usr/local/share/applications",
        "0123456789ABCDEF" * 3,
        "1" * 9 + "7" * 12,
    ]
    rows = [(doc_id, f"é {text} .") for doc_id, text in enumerate(keys + words)]
    findings = find_secrets(documents(spark, rows)).collect()
    assert len({row["doc_id"] for row in findings}) == len(findings) > 0.97 * len(keys)
    assert all(
        (row["start"], row["end"]) == (2, 2 + len(keys[row["doc_id"]]))
        for row in findings
    )
    assert {row["encoding"] for row in findings} >= set(ENCODINGS) - {"hex"}


def test_randomness_p_values_match_hand_computed_values(spark):
    [row] = add_randomness_tests(frame(spark, [("0f" * 12,)], "value string")).collect()
    assert row["encoding"] == "hex" and row["p_symbols"] < 1e-15
    assert row["p_classes"] == pytest.approx(math.erfc(math.sqrt(1.6 / 2)), abs=0.01)
    assert row["p_runs"] == pytest.approx(math.erfc(math.sqrt(23 / 2)), rel=0.02)
    assert row["p_serial"] < 1e-30 and row["p_value"] == 4 * min(
        row["p_symbols"], row["p_serial"]
    )


def test_step_up_procedure_is_applied_per_length_bucket(spark):
    short_rows = [
        ("a" * 20, 0.011),
        ("b" * 20, 0.02),
        ("c" * 20, 0.024),
        ("d" * 20, 0.9),
    ]
    long_rows = [("a" * 40, 0.024), ("b" * 40, 0.5), ("c" * 40, 1.0)] + [
        ("z" * 40, 0.0)
    ] * 50
    not_rejected_df = filter_not_rejected(
        frame(spark, short_rows + long_rows, "value string, p_value double"), 0.04
    )
    assert_same_rows(not_rejected_df, short_rows[3:] + long_rows[:3])


# Vocabulary for the synthetic identifiers generated below.
CODE_WORDS = "base64 buffer config encode factory get handler http2 index parse reader set sha256 stream url utf8"


def generate_keys_and_identifiers(length_range, count):
    """Yield (is_key, value) pairs for `count` random keys and `count` identifiers.

    Keys are sampled from all encodings; identifiers use camel, snake or kebab case.
    """
    rng = random.Random(length_range.start)
    alphabets = list(ENCODINGS.values())
    for _ in range(count):
        length = rng.choice(length_range)
        words = rng.choices(CODE_WORDS.split(), k=length_range.stop)
        yield True, "".join(rng.choices(rng.choice(alphabets), k=length))
        yield False, rng.choice(
            ["".join(map(str.capitalize, words)), "_".join(words), "-".join(words)]
        )[:length]


def test_precision_and_recall_by_length(spark):
    min_precision_by_length = {
        range(20, 32): 0.85,
        range(32, 64): 0.95,
        range(64, 128): 0.99,
    }
    samples = [
        (length_range, *sample)
        for length_range in min_precision_by_length
        for sample in generate_keys_and_identifiers(length_range, 500)
    ]
    docs_df = frame(
        spark,
        [(doc_id, value) for doc_id, (_, _, value) in enumerate(samples)],
        DOCUMENT_SCHEMA,
    )
    detection_counts = Counter(
        samples[doc_id][:2]
        for (doc_id,) in find_secrets(docs_df).select("doc_id").distinct().collect()
    )
    for length_range, min_precision in min_precision_by_length.items():
        true_positives = detection_counts[length_range, True]
        false_positives = detection_counts[length_range, False]
        assert (
            true_positives >= 0.97 * 500
            and true_positives / (true_positives + false_positives) >= min_precision
        )
