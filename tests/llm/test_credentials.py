"""Test secret scanning against a pure-Python reference. All credentials are fake."""

import random
import re

from ordertide.llm.credentials import RULES, SECRET, find_credentials
from tests.llm.corpora import documents, with_conflicting_columns

FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP42" * 2
FAKE_HEX_SECRET = "0123456789abcdef" * 2


def detect_credentials(spark, texts):
    spans_by_doc = dict(find_credentials(documents(spark, texts)).collect())
    return [
        [(span.kind, text[span.start : span.end]) for span in spans_by_doc[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def find_spans_brute_force(text, reach):
    paragraph_breaks = [match.start() for match in re.finditer(r"\n[ \t\r]*\n", text)]
    candidates = [
        (
            match.start(),
            rule_index,
            match.end(),
            rule,
            sum(pos < match.start() for pos in paragraph_breaks),
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if re.search(rule.check, match[0], re.ASCII)
    ]
    spans = []
    for start, rule_index, end, rule, paragraph in candidates:
        is_linked = any(
            (other_rule.role == SECRET) != (rule.role == SECRET)
            and other_paragraph == paragraph
            and max(start, other_start) - min(end, other_end) <= reach
            for other_start, _, other_end, other_rule, other_paragraph in candidates
        )
        if is_linked or rule.strong:
            spans.append((start, rule_index, end, rule.kind, rule.role, is_linked))
    return sorted(spans)


def test_spans_match_brute_force(spark):
    fragments = [
        *(
            "password=",
            "API_KEY : '",
            'Token" = "',
            "pwd:",
            "user=",
            "host: ",
            "https://",
            "@",
        ),
        *(
            FAKE_AWS_ACCESS_KEY,
            FAKE_AWS_ACCESS_KEY[:-1],
            FAKE_HEX_SECRET,
            FAKE_HEX_SECRET[:23],
            "Ab1" * 11,
            "10.0.0.7",
            "x:y",
            "short",
            "longer.1",
        ),
        *(" ", " ", " ", "\n", "\n \n", " 😀 ", " " * 25),
    ]
    rng = random.Random(8)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    spans_by_doc = dict(find_credentials(documents(spark, texts), reach=20).collect())
    for doc_id, text in enumerate(texts):
        assert list(map(tuple, spans_by_doc[doc_id])) == find_spans_brute_force(
            text, reach=20
        ), text


def test_weak_match_requires_nearby_complementary_match(spark):
    assert detect_credentials(
        spark,
        [
            "user=ada pwd=x1 at db://example.test/shop",
            "user=ada at db://example.test/shop",
            "user=ada\n\npwd=x1",
            f"user=ada{' ' * 201}pwd=x1",
            f"{FAKE_AWS_ACCESS_KEY}{' ' * 200}{'Ab1/' * 10}",
        ],
    ) == [
        [
            ("account", "user=ada"),
            ("password", "pwd=x1"),
            ("url", "db://example.test/shop"),
        ],
        [],
        [],
        [],
        [("access", FAKE_AWS_ACCESS_KEY), ("random", "Ab1/" * 10)],
    ]


def test_too_short_match_is_dropped_but_still_consumes_input(spark):
    assert detect_credentials(
        spark,
        [
            "token=token: abcdefg",
            f"😀 Secret = '{FAKE_HEX_SECRET}'",
            FAKE_HEX_SECRET[:23],
        ],
    ) == [
        [],
        [("assign", f"Secret = '{FAKE_HEX_SECRET}"), ("hex", FAKE_HEX_SECRET)],
        [],
    ]


def test_edge_cases_return_one_row_per_input_row(spark):
    dense_text = f"user=ada {FAKE_HEX_SECRET} " * 10_000
    rows = [
        (None, FAKE_HEX_SECRET),
        (1, None),
        (2, ""),
        (3, FAKE_HEX_SECRET),
        (3, FAKE_HEX_SECRET),
        (3, "other"),
        (4, dense_text),
    ]
    spans_df = find_credentials(with_conflicting_columns(documents(spark, rows)))
    counts = (
        spans_df.selectExpr("doc_id", "size(spans) AS spans")
        .orderBy("doc_id", "spans")
        .collect()
    )
    assert counts == [(None, 1), (1, 0), (2, 0), (3, 0), (3, 1), (3, 1), (4, 20_000)]
