import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.llm import brute_force, made_up
from wickline.llm.automata import compile_automaton
from wickline.llm.secret_scan import BASE_RULES, find_secrets

# All credentials in this file are fake.
TEXT_FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "apikey",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "'",
    "AKIA",
    "ABCD1234",
    "0a1b2c3d",
]
TEXT_FRAGMENTS += ["0a1b2c3d4e5f", "x", "é", "😀", "\n", "secret=token :abcdefg"]
SECRET_EXAMPLES = {
    "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
    "code_host_token": "ghp_" + "Xy" * 18,
    "chat_token": "xoxb-" + "Xy-" * 5,
    "web_token": "eyJxx.eyJyy.zz",
    "url_password": "://user:madeup@",
}
PATTERNS = ["a+b", "(ab|ba){2,3}", "b[^a]*c", "(?i)c?A{3,}", "[^ab]a(b|)c"]


def make_edge_case_rows():
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(2000)
    ]
    texts += [
        None,
        "",
        "f" * 23,
        "f" * 23,
        "token" + " " * 3000 + "=abcdef",
        "é " * 600_000 + "a" * 5000,
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    return rows + rows[:20] + [(None, "token=abcdef", None)]


@pytest.fixture(scope="module")
def result(start, spark, no_docs):
    example_rows = [
        (doc_id, f"é {text} é", None)
        for doc_id, text in enumerate(SECRET_EXAMPLES.values())
    ]
    return start(
        base=lambda: find_secrets(
            made_up.frame(spark, make_edge_case_rows()), BASE_RULES
        ),
        shapes=lambda: find_secrets(made_up.frame(spark, example_rows)),
        none=lambda: find_secrets(no_docs),
    )


@pytest.fixture(scope="module")
def finder():
    return compile_automaton(PATTERNS, search_backwards=True)


def test_spans_match_regex_reference(result):
    expected = Counter(
        (doc_id, *brute_force.find_base_secrets(text or ""))
        for doc_id, text, _ in make_edge_case_rows()
    )
    assert (
        Counter((row.doc_id, *map(tuple, row.secrets)) for row in result("base"))
        == expected
    )
    assert {span[0] for row in expected for span in row[1:]} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_known_secret_formats(result):
    actual = [list(map(tuple, row.secrets)) for row in sorted(result("shapes"))]
    assert actual == [
        [(kind, 2, 2 + len(text))] for kind, text in SECRET_EXAMPLES.items()
    ]


def test_empty_input(result):
    assert result("none") == []


@examples(deadline=None)
@given(st.lists(st.sampled_from([*"abcA", "b" * 70])).map("".join))
def test_single_pass_finds_all_match_starts(finder, text):
    states = finder.states_after(np.frombuffer(text.encode(), np.uint8)[::-1])[::-1]
    expected_masks = [
        sum(1 << i for i, p in enumerate(PATTERNS) if re.match(p, text[pos:]))
        for pos in range(len(text))
    ]
    assert finder.accepts[states].tolist() == expected_masks


def test_automata_are_minimal():
    assert (
        len(compile_automaton(["(a|b)*abb"]).accepts)
        == len(compile_automaton(["(a*b*)*(abb|aabb)"]).accepts)
        == 5
    )


@pytest.mark.parametrize("pattern", ["a*", r"(a)\1", "(?=a)b", "^a", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_automaton([pattern])
