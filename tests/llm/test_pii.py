import random
import re
import time

import numpy as np
import pytest

from eventmart.llm.pii import GENERATORS, labelled, personal_spans, probability, redact, share_detector, train
from tests.llm.rows import documents, odd_texts

# All personal data and keys in these tests are made up.
DETECTOR = train()


def found(text, fixed=None):
    return [(span.kind, text[span.start:span.end]) for span in DETECTOR.find(text) if fixed in (None, span.fixed)]


def test_fixed_formats():
    text = "é a.b+c@mail.example.com, 10.0.255.1 and 10.0.256.1; +1 (073) 555-8658 or 4539 1488 0343 6467, not 4539 1488 0343 6468"
    assert found(text, True) == [("email", "a.b+c@mail.example.com"), ("ip", "10.0.255.1"), ("card", "4539 1488 0343 6467"),
                                 ("phone", "+1 (073) 555-8658")]
    assert found("1.2.3." + "9" * 5000) == []


def test_fixed_formats_equal_plain_patterns():
    """Leftmost matches that don't overlap, kind by kind, on texts made of the formats' own characters."""
    from eventmart.llm.pii import FORMATS, fixed_spans
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(12)
    for alphabet in ("a@.-+ é", "12.. ", "0123456789- ", "+12() .-a"):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=60))
            assert [span[:3] for span in fixed_spans(text)] == [
                (kind, *match.span()) for kind, pattern in plain.items() for match in re.finditer(pattern, text) if FORMATS[kind][1](match[0])]


@pytest.mark.parametrize("text", ["@ 1 " + "a" * 300_000, "1" * 300_000 + " @", "+1 555 0100 123, " * 10_000, "a.b@" * 50_000, "(at) " + "x-" * 150_000])
def test_long_texts_take_no_longer_a_character(text):
    start = time.process_time()
    DETECTOR.find(text)
    assert time.process_time() - start < 10


def test_keys_are_found_by_their_context():
    key = "5d190bd7c06284de91015a36974748794293dd8a"
    assert found(f'so token = "{key}" then') == [("secret", key)]
    assert found(f"commit {key} then") == []


def test_precise_on_unseen_examples():
    x, y, kinds = labelled(11, 15)
    chosen = np.array([probability(DETECTOR.trees, row) >= DETECTOR.thresholds[kind] for row, kind in zip(x.tolist(), kinds)])
    for kind in GENERATORS:
        own = np.array([other == kind for other in kinds])
        assert y[own & chosen].mean() >= 0.95 and chosen[own & (y > 0)].mean() >= 0.9


def test_redaction_and_odd_rows(spark):
    detector = share_detector(spark, DETECTOR)
    docs = documents(spark, ["write to me@example.org now", "write to me@example.org now"] + odd_texts())
    rows = docs.select("text", redact(docs.text, detector).alias("redacted"), personal_spans(docs.text, detector).alias("spans")).collect()
    assert [row.redacted for row in rows[:2]] == ["write to <EMAIL> now"] * 2
    assert all(row.redacted == row.text and row.spans == [] for row in rows[2:])
    assert docs.limit(0).select(redact(docs.text, detector)).count() == 0
