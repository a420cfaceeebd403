"""Test secret detection against a reference regex search. All credentials here are fake test data."""

import hashlib
import random
import re

import pytest

from playmart.llm import credentials, queries
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_docs,
    read_table_rows,
    with_conflicting_columns,
    with_edge_cases,
)
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    data_dir,
    physical_plan,
    settings,
)

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
BLOB = "MadeUp0+" * 5
TEXT_FRAGMENTS = [
    *[
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[:23],
        BLOB,
        BLOB.lower(),
        "abcdef",
        "x",
        "é😀",
        "\ufeff",
        "filler " * 3,
    ],
    *[
        "token=",
        "PassWord' : \"",
        "api_key:",
        "toKen=",
        "pwd=",
        "user: ",
        "host=",
        "https://example.org/a",
        "\n \n",
    ],
    *[" "] * 8,
]


def reference_spans(text, max_distance=credentials.MAX_LINK_DISTANCE):
    matches = {}
    for rule_index, rule in enumerate(credentials.CREDENTIAL_PATTERNS):
        for match in re.finditer(rule.pattern, text or "", re.ASCII):
            is_duplicate = rule.weak and any(
                (match.start(1), i, match.end(1)) in matches for i in range(rule_index)
            )
            if re.search(rule.check, match[1]) and not is_duplicate:
                matches[match.start(1), rule_index, match.end(1)] = rule
    boundaries = [
        start for (start, _, _), rule in matches.items() if rule.role == "boundary"
    ]
    candidates = [
        (rule, start, end)
        for (start, _, end), rule in sorted(matches.items())
        if rule.role != "boundary"
    ]

    def has_complement(rule, start, end):
        return any(
            (rule.role == "secret") != (other_rule.role == "secret")
            and max(start - other_end, other_start - end) <= max_distance
            and not any(
                min(start, other_start) < pos < max(start, other_start)
                for pos in boundaries
            )
            for other_rule, other_start, other_end in candidates
        )

    return [
        (rule.kind, *span, rule.weak)
        for rule, *span in candidates
        if not rule.weak or has_complement(rule, *span)
    ]


def random_rows():
    rng = random.Random(8)
    return with_edge_cases(
        ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(400)]
    )


def collect_secrets(docs, **options):
    return [
        (row.doc_id, row.secrets)
        for row in credentials.find_secrets(docs, **options).collect()
    ]


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"😀 {ACCESS} {BLOB}": [("access", 2, 22, False), ("blob", 23, 63, True)],
        f"{ACCESS}\n\n{BLOB}": [("access", 0, 20, False)],
        f"{ACCESS}{' ' * 200}{BLOB}": [
            ("access", 0, 20, False),
            ("blob", 220, 260, True),
        ],
        f"{ACCESS}{' ' * 201}{BLOB}": [("access", 0, 20, False)],
        "host=db;user=ann;pwd=x1": [
            ("host", 5, 7, True),
            ("user", 13, 16, True),
            ("passcode", 21, 23, True),
        ],
        f'TOKEN = "{HEX}"': [("assign", 9, 41, False), ("hex", 9, 41, False)],
        f"{BLOB} pwd=x1": [],
        "user=ann https://example.org": [],
        "token=token: abcdefg": [],
    }
    assert_same_rows(
        collect_secrets(make_docs(spark, enumerate(cases))), enumerate(cases.values())
    )


@pytest.mark.parametrize("joins", [{}, NO_BROADCASTS], ids=["broadcast", "shuffle"])
def test_random_and_edge_case_rows_match_reference(spark, joins):
    rows = random_rows()
    with settings(spark, joins):
        actual = collect_secrets(
            with_conflicting_columns(make_docs(spark, rows)), reach=15
        )
    assert_same_rows(
        actual, [(doc_id, reference_spans(text, 15)) for doc_id, text in rows]
    )


@pytest.mark.parametrize("joins", [{}, NO_BROADCASTS], ids=["broadcast", "shuffle"])
def test_redaction_masks_exactly_the_detected_spans(spark, joins):
    def reference_redact(text):
        masked_positions = {
            pos
            for _, start, end, _ in reference_spans(text)
            for pos in range(start, end)
        }
        output_chars = (
            char if i not in masked_positions else "#" * (i - 1 not in masked_positions)
            for i, char in enumerate(text or "")
        )
        return text and "".join(output_chars)

    rows = [*random_rows(), (-1, f"é {HEX} " * 20_000)]
    with settings(spark, joins):
        redacted_df = credentials.redact_secrets(
            with_conflicting_columns(make_docs(spark, rows)), mask="#"
        )
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(doc_id, reference_redact(text)) for doc_id, text in rows],
    )
    assert_conflicting_columns_preserved(redacted_df)
    assert not re.search("Python|Arrow", physical_plan(redacted_df))


def test_strong_findings_are_greedy_matches_meeting_min_length(spark):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = [
        (doc_id, kind, *match.span(group))
        for doc_id, text in random_rows()
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    findings_df = credentials.find_secrets(make_docs(spark, random_rows())).selectExpr(
        "doc_id", "inline(secrets)"
    )
    assert_same_rows(findings_df.filter("NOT linked").drop("linked"), expected)


def test_empty_input(spark):
    assert credentials.find_secrets(make_docs(spark, [])).isEmpty()


def reference_full_spans(text):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    strong_spans = [
        (kind, *match.span(), False)
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    linked_spans = [span for span in reference_spans(text) if span[3]]
    kind_order = [rule.kind for rule in credentials.CREDENTIAL_PATTERNS]
    return sorted(
        strong_spans + linked_spans,
        key=lambda span: (span[1], kind_order.index(span[0])),
    )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [
        *random_rows(),
        (-1, f'😀 TOKEN = "{HEX}"'),
        (-2, f"\0\r\u2028e\u0301{HEX}apikey=secret=abcdef\x85{ACCESS}"),
    ]
    make_docs(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = (
        queries.secret_findings(spark, str(tmp_path))
        .select("doc_id", "spans")
        .collect()
    )
    assert (-1, "assign:2:43,hex:11:43") in actual
    expected = [
        (
            doc_id,
            ",".join("{}:{}:{}".format(*span) for span in reference_full_spans(text)),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(actual, expected)


def test_secret_findings_query_matches_reference(spark):
    def build_expected_row(row):
        spans = reference_full_spans(row["text"])
        strong_spans, all_spans = (
            ",".join(
                "{}:{}:{}".format(*span) for span in spans if span[3] <= include_weak
            )
            for include_weak in (0, 1)
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(strong_spans.encode()).hexdigest(),
            all_spans,
        )

    findings_df = queries.secret_findings(spark, data_dir("sf0.01"))
    assert_same_rows(
        findings_df, map(build_expected_row, read_table_rows("sf0.01", "documents"))
    )
