"""Tests for secret detection, classification and redaction. All keys and passwords here are fake and grant no access."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwake.llm import queries
from cartwake.llm.secret_scan import (
    BASE_KINDS,
    find_secret_candidates,
    find_secrets,
    redact_secrets,
)
from tests.helpers import create_df, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_clashing_columns,
)

FILES_SCHEMA = "doc_id bigint, text string, repo string, team string"
ORIGIN_COLUMNS = {"repository": "repo", "owner": "team"}
HIGH_ENTROPY_STRING = "q7Zp2LmX9vRt4KcW8nBy3HdF6sJg5TaU1eVo"
FRAGMENTS = [*"=: \"'é\n", "TOKEN", "api_key", "ſecret", "AKIA", "ABC1234", "0123abcd"]

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def make_fake_key(name):
    return sha256(name.encode()).hexdigest()[:40]


def base_spans(text, whole_match=False):
    matches = [
        (match.start(0 if whole_match else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match.group(group)) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
@settings(max_examples=500, deadline=None)
def test_base_candidates_match_reference_rules(fragments):
    text = "".join(fragments)
    assert sorted(
        candidate[:3]
        for candidate in find_secret_candidates(text)
        if candidate[0] in BASE_KINDS
    ) == sorted(base_spans(text))


@pytest.mark.parametrize(
    "kind, template",
    [
        (
            "private_key",
            "-----BEGIN TEST PRIVATE KEY-----{}-----END TEST PRIVATE KEY-----",
        ),
        ("service_key", "use glpat-{} here"),
        ("web_token", "eyJmadeUpHead.madeUpClaims.{}"),
        ("url_password", "postgres://user:{}@db.example.test"),
        ("opaque", "key {}."),
    ],
)
def test_detects_each_additional_kind_exactly_once(kind, template):
    assert [
        (candidate[0], candidate[-1])
        for candidate in find_secret_candidates(template.format(HIGH_ENTROPY_STRING))
    ] == [(kind, True)]


@pytest.mark.usefixtures("as_if_huge")
def test_verdict_depends_on_ownership(spark):
    origins_by_secret = {
        make_fake_key("tutorial"): [(f"r{n}", f"t{n % 3}") for n in range(300)],
        make_fake_key("one team"): [(f"r{n}", "t0") for n in range(9)],
        make_fake_key("forked"): [("r0", "t0"), ("r1", "t1")],
        make_fake_key("unknown origin"): [(None, None)] * 9,
        "0000000000000000": [("r0", "t0")],
        HIGH_ENTROPY_STRING: [("r0", "t0")],
        HIGH_ENTROPY_STRING[::-1]: [(f"r{n}", f"t{n}") for n in range(5)],
    }
    rows = [
        (doc_id, text, *origin)
        for doc_id, (text, origins) in enumerate(origins_by_secret.items())
        for origin in origins
    ]
    secrets_df = find_secrets(create_df(spark, FILES_SCHEMA, rows), **ORIGIN_COLUMNS)
    assert collect_sorted_rows(
        secrets_df, "doc_id", "kind", "repositories", "owners", "verdict"
    ) == [
        (0, "hex", 300, 3, "example"),
        (1, "hex", 9, 1, "live"),
        (2, "hex", 2, 2, "shared"),
        (3, "hex", 0, 0, "live"),
        (4, "hex", 1, 1, "weak"),
        (5, "opaque", 1, 1, "live"),
    ]


def test_redaction_preserves_all_rows_and_skips_example_keys(spark):
    live_key = make_fake_key("live")
    example_key = make_fake_key("example")
    filler = generate_prose(1, 100_000)
    cases = [
        (
            1,
            f'🧬é token = "{live_key}" and {example_key}',
            f'🧬é token = "[SECRET]" and {example_key}',
        ),
        (1, f"{live_key}", "[SECRET]"),
        (1, f"{live_key}", "[SECRET]"),
        (None, f"secret:x-{live_key}-x, {live_key}!", "secret:[SECRET], [SECRET]!"),
        (2, f"{filler} {live_key}", f"{filler} [SECRET]"),
        *((3, text, text) for text in EDGE_CASE_TEXTS[:-1]),
    ]
    rows = [(doc_id, text, "r", "t") for doc_id, text, _ in cases] + [
        (9, example_key, f"r{n}", f"t{n}") for n in range(5)
    ]
    docs_df = with_clashing_columns(
        create_df(spark, FILES_SCHEMA, rows), "row", "spans", "owner", "kind"
    )
    redacted_df = redact_secrets(docs_df, **ORIGIN_COLUMNS)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_rows(
        [(doc_id, text) for doc_id, _, text in cases] + [(9, example_key)] * 5
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, FILES_SCHEMA, [])
    assert (
        find_secrets(empty_df, **ORIGIN_COLUMNS).collect()
        == redact_secrets(empty_df, **ORIGIN_COLUMNS).collect()
        == []
    )


def expected_report(doc_id, text):
    spans = base_spans(text, whole_match=True)
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
    return (
        doc_id,
        *counts,
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_report_lists_base_spans_in_order_and_includes_additional_kinds(
    spark, tmp_path
):
    texts = [
        None,
        "",
        f"é🧬 Api_Key: AKIA{'0' * 16} passwd='{'ab' * 8}'",
        f"short token=abc {HIGH_ENTROPY_STRING}",
    ]
    rows = [(doc_id, text, "s") for doc_id, text in enumerate(texts)]
    create_df(spark, "doc_id bigint, text string, source string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [expected_report(doc_id, text) for doc_id, text in enumerate(texts)]
    expected[3] = (*expected[3][:-1], "opaque:16:52")
    assert [
        row[:6]
        for row in collect_sorted_rows(queries.secret_report(spark, str(tmp_path)))
    ] == expected


def test_report_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = [
        ("token=madeUpValue1", (1, 0, 0), "assign:0:18", ""),
        ("token=madeUpValue", (0, 0, 0), "", ""),
        ('é🧬 {"Api_Key" : "madeUpValue1"}', (1, 0, 0), "assign:5:29", ""),
        (f"{'0' * 15}apikey=madeUpValue1", (1, 0, 1), "hex:0:16,assign:15:34", ""),
        (f"passwd=AKIA{'0' * 16}", (1, 1, 1), "assign:0:27,access:7:27,hex:11:27", ""),
        (
            f"token=madeUpValue1 db://me:{HIGH_ENTROPY_STRING}@host",
            (1, 0, 0),
            "assign:0:18",
            ",url_password:27:63",
        ),
    ]
    rows = [(doc_id, text, "s") for doc_id, (text, *_) in enumerate(cases)]
    create_df(spark, "doc_id bigint, text string, source string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert [
        row[:6]
        for row in collect_sorted_rows(queries.secret_report(spark, str(tmp_path)))
    ] == [
        (doc_id, *counts, sha256(base.encode()).hexdigest(), base + additional)
        for doc_id, (_, counts, base, additional) in enumerate(cases)
    ]


def test_report_does_not_merge_rows_with_duplicate_doc_ids(spark, tmp_path):
    texts = [
        "clean",
        make_fake_key("one"),
        make_fake_key("one"),
        f"token={make_fake_key('other')}",
    ]
    rows = [(doc_id, text, "s") for doc_id in (1, None) for text in texts]
    create_df(spark, "doc_id bigint, text string, source string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sort_rows(
        row[:6] for row in queries.secret_report(spark, str(tmp_path)).collect()
    )
    assert actual == sort_rows(
        expected_report(doc_id, text) for doc_id, text, _ in rows
    )


def test_query_matches_reference_rules_on_sample_data(spark, sample_dir):
    expected = [
        expected_report(doc["doc_id"], doc["text"])
        for doc in table(sample_dir, "documents")
    ]
    assert (
        sorted(row[:6] for row in queries.secret_report(spark, sample_dir).collect())
        == expected
    )
