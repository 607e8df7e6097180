"""Secrets held by names are found whole."""

from __future__ import annotations

import random
import string
import time

import pytest

from geomarts.llm.secret_scan import secret_spans


def named(text: str) -> list[str]:
    return [text[start:end] for kind, start, end, _ in secret_spans(text) if kind == "named"]


@pytest.mark.parametrize("shape", ['"private_key": "{}"', "signing_key={}", "signing_key = '{}'"])
def test_long_literals_are_read_to_their_end(shape):
    # Made up for the test: random letters, no real key.
    key = "".join(random.Random(7).choices(string.ascii_letters + string.digits, k=1700))
    assert named(shape.format(key) + "\nnext: line") == [key]


@pytest.mark.parametrize(
    "text",
    [
        'api_token: str = "{}"',
        "const authToken: string | null = '{}';",
        'static API_TOKEN: &\'static str = "{}";',
        'val apiToken: String? = "{}"',
        'signing_secret = k\nk = "{}"',
        'signing_secret = a\na = b\nb: str = "{}"\nb = a',
        'k = "{}"\nsigning_secret = k\nk = "later"',
    ],
)
def test_types_and_later_definitions_are_understood(text):
    literal = "Zx81kQ9vTr45LmPw"  # made up for the test
    assert named(text.replace("{}", literal)) == [literal]


KEY = "Zx81kQ9vTr45LmPw7Hd2"  # made up for the test


@pytest.mark.parametrize(
    "text",
    [
        f"run --signing-key={KEY} now",
        f'os.environ["SIGNING_KEY"] = "{KEY}"',
        f'signing_key = """{KEY}"""',
        f"const signingKey = `{KEY}`;",
        f"signing_key: |\n  {KEY}\nnext: 1",
        f'signing_key = b"{KEY}"',
        f'String signingKey = new String("{KEY}");',
        f'key = os.getenv("SIGNING_KEY", "{KEY}")',
        f'{"a.very.long.dotted.property.name." * 5}signing.key={KEY}',
    ],
)
def test_literals_of_every_form_are_read(text):
    assert [text[a:b] for kind, a, b, _ in secret_spans(text) if kind == "named"] == [KEY]


def test_added_parts_are_one_literal():
    text = f'signing_key = "{KEY[:10]}" + "{KEY[10:]}"'
    assert [text[a:b] for kind, a, b, _ in secret_spans(text) if kind == "named"] == [f'{KEY[:10]}" + "{KEY[10:]}']


@pytest.mark.parametrize("part", ["a", "a.", "a-", "--a", '"', "a=", 'a="', "a: |\n ", "a(", "`", "a: a ", "'" * 3, ", "])
def test_long_texts_take_linear_time(part):
    began = time.perf_counter()
    secret_spans(part * (400_000 // len(part)) + "=")
    assert time.perf_counter() - began < 20
