"""Personal data in long and random texts, made up for the tests."""

import random
import re
import time

import pytest

from bucketry.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_strict_spans_against_plain_patterns():
    rng = random.Random(6)
    for alphabet in ("a@.-_", "ab1@.%é ", "01.+ ", "0123456789 -", "2509.", "+12() .-9"):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(60)))
            want = [(m.start(), n, m.end()) for n, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if holds(kind, m[0])]
            assert personal_data.strict_spans(text) == sorted(want), text


@pytest.mark.parametrize(
    "text",
    [
        "a" * 1_000_000 + " me@example.org", "at " + "x" * 1_000_000 + " @ at ", "1" * 1_000_000 + "@", "0" * 5000 + "1.2.3.4", "1.2.3." + "0" * 5000 + "4",
        "me@example.org " * 30_000, "+1" + " " * 1_000_000, "1 " * 500_000, "a." * 500_000 + "@", "@" * 500_000,
    ],
    ids=["run", "loose", "digits", "zeros", "later zeros", "many", "blanks", "singles", "dots", "signs"],
)
def test_long_texts_take_seconds(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    started = time.monotonic()
    found = personal_data.find_personal_data(docs).first()
    assert time.monotonic() - started < 60
    assert len(found.strict) == text.count("example.org") + text.count(".2.3.")
