"""Tests for the secret and personal data scanners. All keys, passwords, addresses and numbers are synthetic."""

import random
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.llm import personal_data, secret_scan
from fleetgauge.llm.personal_data import find_personal_data, find_seeds
from fleetgauge.llm.secret_scan import find_credential_parts, find_secrets
from fleetgauge.llm.text import format_spans, mask_spans
from tests.llm.support import make_documents_df, make_documents, make_edge_case_rows

ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
OPAQUE_TOKEN = "madeUp0" * 5


def find_match_spans(pattern: str, text: str, predicate) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(pattern, text) if predicate(match)]


def extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char in "0123456789"]


def is_luhn_valid(digits: list[int]) -> bool:
    doubled = [2 * n - 9 * (n > 4) for n in digits[-2::-2]]
    return (sum(doubled) + sum(digits[::-2])) % 10 == 0


def text_strategy(*fragments: str):
    return st.lists(st.sampled_from(fragments), max_size=30).map("".join)


@settings(max_examples=1500, deadline=None)
@given(
    text_strategy(
        "token",
        "Api_Key",
        "paſsword",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "0123abcd",
        "ABCDEFG",
        "x/",
        "é",
        "\n",
    )
)
def test_base_secrets_match_reference_regexes(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    expected = {
        "assign": find_match_spans(
            assignment_pattern, text, lambda match: len(match[2]) >= 12
        ),
        "access": find_match_spans(
            "AKIA[A-Z0-9]+", text, lambda match: len(match[0]) >= 18
        ),
        "hex": find_match_spans("[0-9a-f]+", text, lambda match: len(match[0]) >= 16),
    }
    parts = find_credential_parts(text)
    assert {
        kind: [part[1:3] for part in parts if part[0] == kind]
        for kind in secret_scan.BASE_KINDS
    } == expected


@settings(max_examples=1500, deadline=None)
@given(
    text_strategy(
        "a",
        "_",
        "@",
        "b.c",
        ".",
        "1.2.",
        "256",
        "007",
        "+1",
        " ",
        "-",
        "(",
        "0000",
        "4111111111111111",
        "é",
    )
)
def test_seeds_match_reference_regexes(text):
    expected = {
        "email": find_match_spans(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text, bool
        ),
        "ip": find_match_spans(
            r"[0-9]+(\.[0-9]+){3}",
            text,
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": find_match_spans(
            r"[0-9]([\x20-]?[0-9])+",
            text,
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": find_match_spans(
            r"\+[0-9][\x20().0-9-]+[0-9]",
            text,
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    seeds = list(find_seeds(text))
    assert {
        kind: [seed[1:] for seed in seeds if seed[0] == kind]
        for kind in personal_data.BASE_KINDS
    } == expected


def scan_texts(spark, scanner, texts: list[str]) -> list[list[tuple[str, str]]]:
    """Return each text's spans as (kind, content) pairs, asserting that the appended edge-case rows have no spans."""
    rows = [*make_documents(texts), *make_edge_case_rows()]
    result = scanner(make_documents_df(spark, rows)).collect()
    spans = {row.doc_id: row.spans for row in result if row.spans}
    assert len(result) == len(rows) and spans.keys() <= set(range(len(texts)))
    return [
        [(s.kind, text[s.start : s.end]) for s in spans.get(doc_id, [])]
        for doc_id, text in enumerate(texts)
    ]


def test_weak_candidates_require_nearby_complementary_part_in_same_scope(spark):
    cases = {
        "pwd=hunter2": [],
        "user=maria host=db.example.com": [],
        f"see {OPAQUE_TOKEN} at https://example.com/": [],
        "😀 user=maria\npwd=hunter2": [
            ("account", "maria"),
            ("short_secret", "hunter2"),
        ],
        "user=maria\n\npwd=hunter2": [],
        "[one]\nuser=maria\n[two]\npwd=hunter2": [],
        "user=maria password=${SECRET}": [],
        "user=maria"
        + " " * 236
        + "pwd=hunter2": [("account", "maria"), ("short_secret", "hunter2")],
        "user=maria" + " " * 237 + "pwd=hunter2": [],
        f"{ACCESS_KEY} {OPAQUE_TOKEN}": [
            ("access", ACCESS_KEY),
            ("opaque_token", OPAQUE_TOKEN),
        ],
        "db://al:s3cr3t@db.example.com:5432/x": [
            ("account", "al"),
            ("short_secret", "s3cr3t"),
            ("endpoint", "db.example.com:5432"),
        ],
        "token=0123456789abcdef": [
            ("assign", "token=0123456789abcdef"),
            ("hex", "0123456789abcdef"),
        ],
    }
    assert scan_texts(spark, find_secrets, list(cases)) == list(cases.values())


def test_credential_linking_matches_all_pairs_reference(spark):
    rng = random.Random(2)
    fragments = [
        "user=maria",
        "pwd=hunter2",
        "host=db.example.com",
        ACCESS_KEY,
        OPAQUE_TOKEN,
        "\n\n",
        "- " * 50,
        "- " * 110,
    ]
    texts = [" ".join(rng.choices(fragments, k=n % 20)) for n in range(300)]

    def compute_expected_spans(text: str) -> list[tuple[str, str]]:
        parts = sorted(find_credential_parts(text), key=lambda part: part[1])
        spans = []
        for kind, start, end, scope in parts:
            nearby_kinds = {
                other[0]
                for other in parts
                if other[3] == scope and max(other[1] - end, start - other[2]) <= 240
            }
            if kind in secret_scan.BASE_KINDS or nearby_kinds & set(
                secret_scan.COMPLEMENTARY_KINDS[kind]
            ):
                spans.append((kind, text[start:end]))
        return spans

    expected = list(map(compute_expected_spans, texts))
    assert (
        500
        < sum(map(len, expected))
        < sum(len(find_credential_parts(text)) for text in texts) - 300
    )
    assert scan_texts(spark, find_secrets, texts) == expected


def compute_bootstrap_scores(texts: list[str]) -> dict[int, tuple[float, str]]:
    """Return (confidence, kind) for each instance by scoring the pattern-instance graph in memory."""
    seeds, instances_by_pattern = {}, defaultdict(set)
    for kind, _, _, instance, patterns in (
        mention for text in texts for mention in personal_data.find_mentions(text)
    ):
        seeds |= {instance: (1.0, kind)} if kind else {}
        for pattern in patterns:
            instances_by_pattern[pattern].add(instance)
    previous_scores, scores = {}, seeds
    while len(scores) > len(previous_scores):
        previous_scores, scores = scores, dict(seeds)
        for instances in instances_by_pattern.values():
            for kind in personal_data.BASE_KINDS:
                instance_scores = [
                    previous_scores.get(instance, (0.0, None)) for instance in instances
                ]
                support = sum(
                    confidence
                    for confidence, instance_kind in instance_scores
                    if instance_kind == kind
                )
                penalty = 2 + sum(
                    1 if instance_kind else 0.25
                    for _, instance_kind in instance_scores
                    if instance_kind != kind
                )
                if (pattern_confidence := support / (support + penalty)) >= 0.7:
                    scores |= {
                        instance: max(
                            scores.get(instance, (0.0, "")), (pattern_confidence, kind)
                        )
                        for instance in instances
                    }
    return scores


def test_bootstrapping_matches_sequential_reference_on_chain_of_six_contexts(spark):
    rng = random.Random(3)
    context_words = ["ring", "dial", "page", "buzz", "fax", "telex", "order", "mail"]
    texts = [f"ring +1 202 555 01{n:02d}\nmail u{n}@example.com" for n in range(99)]
    for k in range(5):
        texts += [
            f"{context_words[k]} 55{k}-0{n:03d}\n{context_words[k + 1]} 55{k}-0{n:03d}"
            for n in range(80 - 15 * k)
        ]
    texts += [f"{rng.choice(context_words)} 559-0{n:03d}" for n in range(30)]
    scores = compute_bootstrap_scores(texts)

    def compute_expected_spans(text: str) -> set[tuple[str, str]]:
        mentions = [
            mention
            for mention in personal_data.find_mentions(text)
            if mention[3] in scores
        ]
        return {
            (kind or f"learned_{scores[instance][1]}", text[start:end])
            for kind, start, end, instance, _ in mentions
        }

    assert {
        text.split()[0] for text in texts[-30:] if compute_expected_spans(text)
    } == set(context_words) - {"order"}
    assert list(map(set, scan_texts(spark, find_personal_data, texts))) == list(
        map(compute_expected_spans, texts)
    )


def test_patterns_discover_identifiers_over_several_iterations(spark):
    rng = random.Random(1)
    local_numbers = [f"555-01{n:02d}" for n in range(12)]
    texts = [
        "Please ring 555-0199 today",
        "Our hotline 555-0198",
        "Order 555-0197 has shipped",
        "😀 Mail jo@example.com from 192.0.2.1",
        *(f"Just ring +1 202 555 {rng.randrange(10_000):04d}" for _ in range(30)),
        *(f"Then ring {number}\nthe hotline {number}" for number in local_numbers),
        *["Order +1 202 555 0100"] * 20,
    ]
    assert scan_texts(spark, find_personal_data, texts)[:4] == [
        [("learned_phone", "555-0199")],
        [("learned_phone", "555-0198")],
        [],
        [("email", "jo@example.com"), ("ip", "192.0.2.1")],
    ]


def test_long_repetitive_inputs_are_scanned_in_linear_time():
    for text in (
        "9" * 400_000,
        "a" * 400_000 + "@",
        "@a.b" * 100_000,
        "1 " * 200_000,
        "token" * 80_000 + "=",
    ):
        personal_data.find_mentions(text)
        find_credential_parts(text)


def test_spans_are_formatted_and_masked(spark):
    spans = [("b", 7, 9), ("a", 2, 5), ("c", 3, 6)]
    df = spark.createDataFrame(
        [(spans,)], "spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    )
    row = df.select(
        format_spans(df.spans), mask_spans(F.lit("😀123456789"), df.spans)
    ).first()
    assert tuple(row) == ("b:7:9,a:2:5,c:3:6", "😀1[a]6[b]9")
