"""All keys, passwords and hosts in this file are synthetic test data."""

import random
import re
from hashlib import sha256

from starledger.llm import queries
from starledger.llm.secret_scan import scan_secrets
from tests.llm.support import documents, sort_rows, table_rows, with_conflicting_columns

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "MadeUp/Key0" * 4
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def reference_secret_scan(doc_id, text):
    text = text or ""
    matches = {
        "assign": [
            match for match in ASSIGNMENT_PATTERN.finditer(text) if len(match[2]) >= 8
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
        ],
    }
    spans = sorted(
        ((kind, *match.span()) for kind in matches for match in matches[kind]),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
    return (
        doc_id,
        *map(len, matches.values()),
        sha256(serialized_spans.encode()).hexdigest(),
    )


def assert_query_finds_high_confidence_spans(spark, folder):
    rows = table_rows(queries.read_table(spark, folder, "documents"), "doc_id", "text")
    actual = table_rows(queries.secret_scan(spark, folder))
    assert [row[:-1] for row in actual] == sort_rows(
        reference_secret_scan(*row) for row in rows
    )
    for *_, digest, spans in actual:
        high_confidence_spans = [
            span
            for span in spans.split(",")
            if span.split(":")[0] in ("assign", "access", "hex")
        ]
        assert sha256(",".join(high_confidence_spans).encode()).hexdigest() == digest


def test_finds_high_confidence_spans_in_edge_case_and_random_texts(spark, tmp_path):
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "passwd",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABC123",
        "abcdef0123456789",
    ]
    fragments += ["😀", "\n", "\n\n", "token=secret: ", "user=jo ", FAKE_ACCESS_KEY]
    rng = random.Random(0)
    rows = [(doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (None, FAKE_ACCESS_KEY),
        rows[0],
        (1, FAKE_ACCESS_KEY),
        (202, "word " * 400_000 + FAKE_ACCESS_KEY),
    ]
    rows += [(203, f"{FAKE_ACCESS_KEY} pwd=abcd\n" * 3000), (204, "f" * 500_000)]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_query_finds_high_confidence_spans(spark, str(tmp_path))


def test_low_confidence_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        FAKE_SECRET: [],
        "user=jo at https://db.example.org": [],
        f"pwd=abcd {FAKE_SECRET}": [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET}": ["access", "opaque"],
        f"{FAKE_SECRET}{' ' * 200}{FAKE_ACCESS_KEY}": ["opaque", "access"],
        f"{FAKE_SECRET}{' ' * 201}{FAKE_ACCESS_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": ["access"],
        f"[first]\n{FAKE_ACCESS_KEY}\n[second]\n{FAKE_SECRET}": ["access"],
        "host=db.example.org:5432\nuser=jo\npassword=abcd": [
            "endpoint",
            "account",
            "passphrase",
        ],
        "user=jo password=long-enough": ["account", "assign"],
    }
    scanned = (
        scan_secrets(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    assert {
        text: [finding.kind for finding in row.findings]
        for text, row in zip(cases, scanned)
    } == cases
    assert [
        (finding.start, finding.end, finding.linked_to)
        for finding in scanned[8].findings
    ] == [
        (0, 24, [33]),
        (25, 32, [33]),
        (33, 46, [0, 25]),
    ]


def test_empty_table(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_query_matches_reference_scan(spark, folder):
    assert_query_finds_high_confidence_spans(spark, folder)
