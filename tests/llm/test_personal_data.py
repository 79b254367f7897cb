"""Personal data in long lines; all numbers and names are made up for the test."""

import re

import pytest

from epiframe.llm.personal_data import LABELLED_LINES, ShapeTagger, find_spans, rule_spans


@pytest.fixture(scope="module")
def tagger():
    return ShapeTagger().fit(LABELLED_LINES)


@pytest.mark.parametrize("number", ["030 555 0142", "(212) 555-0107"])
def test_a_number_is_found_whole_wherever_it_stands(tagger, number):
    texts = ["word " * n + f"call {number} after six" + " word" * 30 for n in [*range(220), 383, 384, 575, 1000]]
    found = [[t[s:e] for _, s, e, _ in spans] for t, spans in zip(texts, find_spans(tagger, texts), strict=True)]
    assert found == [[number]] * len(texts)


def test_impossible_addresses_are_no_addresses(tagger):
    texts = ["server 999.300.1.2 is down", "ping 10.0.0.256 failed", "from 172.16.4.300 to 172.16.4.10 only"]
    found = [[(k, t[s:e]) for k, s, e, _ in spans] for t, spans in zip(texts, find_spans(tagger, texts), strict=True)]
    assert found == [[], [], [("ip", "172.16.4.10")]]


def _cards(text: str) -> list[tuple[int, int]]:
    found = []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            found.append(m.span())
    return found


def test_card_rule_equals_the_plain_pattern():
    texts = [f"{a}{sep}5678{sep}9010{sep}{b} x" for a in range(4000, 4040) for b in ("1234", "12", "1", "123456 7") for sep in ("", " ", "-", "  ")]
    for text in texts:
        assert [(s, e) for kind, s, e in rule_spans(text) if kind == "card"] == _cards(text)
    assert any(map(_cards, texts))
