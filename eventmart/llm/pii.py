"""Personal data in texts: fixed formats, and candidates that boosted trees judge by form and context.

Emails, IP addresses, card and phone numbers have a format and a check of their own and are always
taken.  For what has no fixed format (keys and passwords, national phone and account numbers,
spelt-out addresses) generators propose every span that might be one, overlapping or not.  Boosted
trees give each a probability from its form and the words before it.  A kind's threshold is the
lowest at which the spans it selects are precise on examples that the trees haven't seen.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.trees import boost, fill, probability
from eventmart.session import entry_point, ship_package
from eventmart.sources.tables import read_table


class Span(NamedTuple):
    """Code points ``start`` up to ``end``; ``fixed``: found by its format alone."""

    kind: str
    start: int
    end: int
    fixed: bool
    score: float


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts double."""
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2]]
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


#: The characters before the @ of an email address, and what follows them.
NAME_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Email addresses, leftmost first, looked for around each @ so that long words cost no more than others."""
    after, at = 0, text.find("@")
    while at >= 0:
        start = after + len(text[after:at].rstrip(NAME_CHARS))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        after = domain.end() if domain else at + 1
        at = text.find("@", after)


def matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    """A function that gives the places of a pattern in a text."""
    find = re.compile(pattern).finditer
    return lambda text: (match.span() for match in find(text))


#: Kinds with a fixed format: where it is found, and a check.
FORMATS = {
    "email": (emails, lambda found: True),
    "ip": (matches(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
           lambda found: all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.split("."))),
    "card": (matches(r"[0-9]([\x20-]?[0-9])+"),
             lambda found: 16 <= len(number := digits(found)) <= 19 and passes_luhn(number)),
    "phone": (matches(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda found: 8 <= len(digits(found)) <= 15),
}
#: Kinds without one: what might be such a span.
GENERATORS = {
    "secret": re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}={0,2}"),
    "number": re.compile(r"(?<![0-9A-Za-z])[0-9][0-9 ()/.-]{5,24}[0-9](?![0-9A-Za-z])"),
    "account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{2,4}){3,8}\b"),
    "address": re.compile(r"(?<![\w.+-])[\w.+-]+ ?[\[(] ?at ?[\])] ?[\w-]+(?: ?[\[(] ?dot ?[\])] ?[\w-]+|\.[\w-]+)+", re.I),
}
KINDS = [*FORMATS, *GENERATORS]
#: A text without any of these has no span of any kind.
SIGNS = re.compile(r"[0-9@]|[\[(] ?at ?[\])]", re.I)
#: Words before a span that say what it is.
HINTS = {
    "secret": re.compile(r"(token|key|secret|passw|pwd|credential|auth|bearer)\w*\W*$", re.I),
    "number": re.compile(r"(phone|call|tel|mobile|cell|fax|ssn|social security|passport|account|contact|whatsapp)\w*\W*(\w+\W+)?$", re.I),
    "other": re.compile(r"(version|order|page|isbn|issn|commit|sha|md5|build|total|year|date|on|price|id|ref|no)\w*\W*$", re.I),
}

#: Made-up sentences with the personal part in «»; those without are look-alikes.
EXAMPLES = {
    "secret": ['{w5} token = "«{h40}»" {w4}', "{w3} api_key: «{x32}» {w3}", "password=«{x14}1» {w5}", "{w4} secret «{a6}{d3}{x12}»",
               "Authorization: Bearer «{x24}7{x12}» {w2}", "export AWS_SECRET_ACCESS_KEY=«{x20}/{x9}4{x10}»", "{w2} auth_token '«{h32}»'"],
    "number": ["call me at «({d3}) {d3}-{d4}» {w4}", "{w3} tel. «0{d2} {d3} {d4}» {w2}", "SSN «{d3}-{d2}-{d4}» {w3}", "{w2} phone: «{d3}-{d3}-{d4}» {w2}",
               "mobile «0{d3} {d7}»", "{w4} account number «{d10}» {w2}", "fax «0{d2}/{d7}» {w3}", "passport no «{d9}» {w3}"],
    "account": ["IBAN «DE{d2} {d4} {d4} {d4} {d4} {d2}» {w3}", "{w4} «FR{d2}{d20}» {w2}", "{w3} «ES{d2} {d4} {d4} {d4} {d4} {d4}»"],
    "address": ["{w3} «{a5} [at] {a7} [dot] com» {w2}", "{w2} «{a4}.{a6} (at) {a8}.org» {w3}", "write to «{a6}(at){a5}(dot)net» {w2}"],
    "": ["{w4} commit {h40} {w3}", "{w5} {d16} {w5}", "{w3} {d12} {w4}", "{w2} {d3} {d3} {d3} {w3}", "on 20{d2}-{d2}-{d2} {w4}", "{w3} 19{d2} - 20{d2} {w3}",
         "order {d10} {w4}", "{w4} {a9}_{d2}_{a5} {w2}", "isbn 978-{d1}-{d4}-{d4}-{d1} {w2}", "{w3} {d2}.{d2}.20{d2} {w4}", "total {d3}.{d3}.{d3} {w2}",
         "{w3} sha256 {h64} {w1}", "{w4} {a12}{d1} {w4}", "{w3} {a6}-{a5}-{d4} {w3}", "{w5} {d8} {w5}", "/{a6}/{a7}/{d4}/{a8} {w2}", "{w2} {d5}-{d5} {w4}",
         "ID AB{d2} CD{d2} EF{d2} GH{d2} {w3}", "{w3} {h32} {w3}", "{w6} {d3}-{d3}-{d4} {w4}", "look (at) {a5} {w3}", "version {d2}.{d2}.{d4} {w2}"],
}


def fixed_spans(text: str) -> list[Span]:
    """The spans of each kind with a fixed format, leftmost first; what fails its check is dropped."""
    return [Span(kind, start, end, True, 1.0) for kind, (places, is_right) in FORMATS.items()
            for start, end in places(text) if is_right(text[start:end])]


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in GENERATORS.items():
        for match in pattern.finditer(text):
            yield kind, *match.span()


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """The form of a span and what stands before it, as numbers."""
    span, before = text[start:end], text[max(0, start - 40):start]
    size, counts = len(span), Counter(span)
    n_digits = sum(counts[digit] for digit in "0123456789")
    spread = -sum(n / size * math.log2(n / size) for n in counts.values())
    groups = re.findall("[0-9]+", span)
    return [float(KINDS.index(kind)), size, n_digits, n_digits / size, spread, len(groups), max(map(len, groups), default=0),
            sum(map(str.isupper, span)), sum(map(str.islower, span)), *(float(bool(hint.search(before))) for hint in HINTS.values()),
            float(before.rstrip("\"' ").endswith(("=", ":"))), float(span.startswith("0"))]


class Detector(NamedTuple):
    trees: list
    thresholds: dict[str, float]

    def find(self, text: str | None) -> list[Span]:
        """All spans, in order of kind and start.

        Of candidates that overlap one another the likeliest stays, the longest of equals; one that
        overlaps a span of fixed format goes. The time is in proportion to the text, whatever its words are like.
        """
        if not text or not SIGNS.search(text):
            return []
        taken, covered = fixed_spans(text), bytearray(len(text))
        for span in taken:
            covered[span.start:span.end] = b"\1" * (span.end - span.start)
        judged = [Span(kind, start, end, False, probability(self.trees, features(text, kind, start, end)))
                  for kind, start, end in candidates(text)]
        for span in sorted(judged, key=lambda span: (-span.score, span.start - span.end, span.start)):
            if span.score >= self.thresholds[span.kind] and 1 not in covered[span.start:span.end]:
                covered[span.start:span.end] = b"\1" * (span.end - span.start)
                taken.append(span)
        return sorted(taken, key=lambda span: (KINDS.index(span.kind), span.start))


def labelled(seed: int, copies: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Features, labels and kinds of the candidates in made-up sentences."""
    rng, x, y, kinds = random.Random(seed), [], [], []
    for kind, templates in EXAMPLES.items():
        for template in templates * copies:
            marked = fill(template, rng)
            text, low, high = marked.replace("«", "").replace("»", ""), marked.find("«"), marked.find("»") - 1
            for found, start, end in candidates(text):
                covered = min(end, high) - max(start, low)
                x.append(features(text, found, start, end))
                y.append(float(found == kind and covered >= 0.8 * max(end - start, high - low)))
                kinds.append(found)
    return np.array(x), np.array(y), kinds


def train(copies: int = 40, precision: float = 0.98) -> Detector:
    """A detector fitted to ``copies`` of each example; other copies set the thresholds."""
    x, y, _ = labelled(1, copies)
    trees = boost(x, y)
    x, y, kinds = labelled(2, copies)
    scores = np.array([probability(trees, row) for row in x.tolist()])
    thresholds = {}
    for kind in GENERATORS:
        own = np.array([found == kind for found in kinds])
        order = np.argsort(-scores[own], kind="stable")
        right = y[own][order].cumsum() / np.arange(1, own.sum() + 1)
        enough = np.flatnonzero(right >= precision)
        thresholds[kind] = max(0.5, float(scores[own][order][enough[-1]])) if len(enough) else 2.0
    return Detector(trees, thresholds)


def share_detector(spark: SparkSession, detector: Detector | None = None) -> Broadcast:
    ship_package(spark)
    return spark.sparkContext.broadcast(detector or train())


def personal_spans(text: Column, detector: Broadcast) -> Column:
    """The spans of personal data in each text; none for null."""
    @F.pandas_udf("array<struct<kind: string, start: int, end: int, fixed: boolean, score: double>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [span._asdict() for span in detector.value.find(text)])
    return spans(F.coalesce(text, F.lit("")))


def redact(text: Column, detector: Broadcast) -> Column:
    """Each text with its personal data replaced by the kind, as in ``<EMAIL>``; null stays null."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else replaced(text, detector.value.find(text)))
    return redacted(text)


def replaced(text: str, spans: list[Span]) -> str:
    """Spans that overlap give way together, to the kind of the first."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= at:
            parts += [text[at:span.start], f"<{span.kind.upper()}>"]
        at = max(at, span.end)
    return "".join(parts) + text[at:]


def joined(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


@entry_point
def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: counts, positions and a digest of the fixed formats."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_spans(F.col("text"), share_detector(spark)).alias("found"))
    fixed = found.withColumn("fixed", F.expr("filter(found, s -> s.fixed)"))
    counts = [F.expr(f"size(filter(fixed, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in FORMATS]
    return fixed.select("doc_id", *counts, F.sha2(joined("fixed"), 256).alias("base_sha256"), joined("found").alias("spans"),
                        F.size("found").cast("long").alias("n_spans"))
