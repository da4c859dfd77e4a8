"""Test that the trigram index never causes false negatives in secret scans. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shapegrid.llm import queries
from shapegrid.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    find_candidate_blocks,
    scan_secrets,
    build_trigram_index,
)
from shapegrid.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    all_of,
    any_of,
    build_trigram_query,
)
from tests.brute_force import rows as stored_rows
from tests.llm import brute_force, made_up
from tests.support import physical_plan

HEX = "0123456789abcdef" * 2

TEXTS = [
    f'😀é PassWord : \'abc123\' and API_KEY"="{HEX}" and apikey=short',
    "token=token: abcdefg token=token=abcdefg secret\t=abcdefg ſecret=abcdefg",
    f"AKIA{'X' * 15} AKIA{'X' * 16} akia{'x' * 16} AKIAAKIA{'7' * 24}",
    f"{HEX[:23]} {HEX[:24]} {HEX.upper()} g{HEX}g",
    *("." * padding + "passwd=abcdef" for padding in range(4089, 4098)),
    "\n".join(f"token={HEX}" for _ in range(3000)),
]

REGEX_ATOMS = st.sampled_from(
    [
        "a",
        "b",
        "c",
        "ab",
        "abc",
        "B",
        "[ab]",
        "[a-c]",
        "[^a]",
        ".",
        r"\d",
        "é",
        "(?i:a)",
    ]
)
REGEX_PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}"])).map(
            lambda pair: "(?:%s)%s" % pair
        ),
    ),
    max_leaves=8,
)


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def collect_secrets(result_df):
    return made_up.to_sorted_tuples(
        (row.doc_id, list(map(tuple, row.secrets))) for row in result_df.collect()
    )


@settings(max_examples=300)
@given(pattern=REGEX_PATTERNS, data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="aAbBcé1 ")),
    )


def test_builds_expected_trigram_queries():
    assert build_trigram_query("AKIA[A-Z]+") == all_of(["aki", "kia"])
    assert build_trigram_query("ab[cd]e.*xyz") == all_of(
        [any_of([all_of(["abc", "bce"]), all_of(["abd", "bde"])]), "xyz"]
    )
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["abc|x", "(abc)*d", r"\p{L}abc", "[a[bc]]xyz", "[a-z&&[^x]]abc", "(?iu)secret"],
)
def test_unindexable_patterns_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_edge_case_rows_and_borderline_secrets_match_brute_force(
    scattered, tight_limits
):
    rows = [
        *enumerate(TEXTS, 55),
        *made_up.make_edge_case_rows(),
        (None, TEXTS[0]),
        (-8, TEXTS[2]),
    ]
    result_df = scan_secrets(made_up.documents(scattered, rows), BASE_RULES)
    assert collect_secrets(result_df) == made_up.to_sorted_tuples(
        (doc_id, brute_force.secrets(text)) for doc_id, text in rows
    )
    assert scan_secrets(made_up.documents(scattered, [])).isEmpty()


def test_default_rules_detect_additional_secret_types(spark):
    examples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github": "ghp_" + "Z" * 36,
        "slack": "xoxb-" + "Z" * 12,
        "jwt": ".".join(["eyJZZZZZZZZ"] * 3),
        "url_password": "://someone:hunter2@",
    }
    result_df = scan_secrets(
        made_up.documents(
            spark, enumerate(f"see {text} here" for text in examples.values())
        )
    )
    assert collect_secrets(result_df) == [
        (i, [(kind, 4, 4 + len(text))])
        for i, (kind, text) in enumerate(examples.items())
    ]


def test_detects_url_passwords_of_any_length(spark):
    # Fake usernames and passwords.
    lengths = [(64, 64), (7, 65), (7, 200), (200, 7), (100_000, 100_000)]
    credentials = [
        f"://{'u' * user_length}:{'Z' * password_length}@"
        for user_length, password_length in lengths
    ]
    result_df = scan_secrets(
        made_up.documents(
            spark,
            enumerate(f"https{credential}example.org" for credential in credentials),
        )
    )
    assert collect_secrets(result_df) == [
        (i, [("url_password", 5, 5 + len(credential))])
        for i, credential in enumerate(credentials)
    ]


def test_long_urls_without_credentials_do_not_match(spark):
    # Synthetic near misses that would stall a regex with super-linear backtracking.
    near_misses = [f"https://{'u' * 500_000}:{'Z' * 500_000}/@", "://u:ZZZ" * 100_000]
    assert collect_secrets(
        scan_secrets(made_up.documents(spark, enumerate(near_misses)))
    ) == [(0, []), (1, [])]


def test_persisted_index_prunes_candidates_for_new_rule(spark, tmp_path):
    docs_df = made_up.documents(
        spark, [(1, "pin: 1234"), (2, "spin in: 12"), (3, "nothing"), (70, "PIN: 9")]
    )
    build_trigram_index(docs_df).orderBy("trigram").write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    rule = SecretRule("pin", r"pin: \d+")
    candidates_df = find_candidate_blocks(index_df, [build_trigram_query(rule.pattern)])
    assert sorted(candidates_df.collect()) == [(0, [0b110]), (1, [1 << 6])]
    assert "In(trigram" in physical_plan(candidates_df)
    assert collect_secrets(
        scan_secrets(docs_df, [rule], index_df).where("size(secrets) > 0")
    ) == [(1, [("pin", 0, 9)])]


def test_sample_corpus_matches_brute_force_without_python_udfs(spark, sample_dir):
    expected = []
    for row in stored_rows(sample_dir, "documents"):
        spans = ",".join("%s:%d:%d" % span for span in brute_force.secrets(row["text"]))
        counts = [spans.count(rule.kind) for rule in BASE_RULES]
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    result_df = queries.secret_spans(spark, sample_dir)
    assert sorted(result_df.collect()) == sorted(expected) and any(
        row[-1] for row in expected
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
