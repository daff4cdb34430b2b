"""Secrets in text, and weak candidates that are reported when their other parts are near.

Assigned passwords and tokens, access identifiers and long hexadecimal runs stand for
themselves. A lone random string or a service address does not. Credentials often come in parts
though: within a scope of the text, an access identifier, a secret and perhaps an endpoint. So
weak candidates are joined, by the interval around each access identifier, to the identifiers
near them, and count only where a complementary part is found.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.session import ship_package

#: Characters before and after an access identifier in which its other parts may stand.
SCOPE_CHARS = 400
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 12, 18, 16

_ASSIGNED = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(rf"[0-9a-f]{{{MIN_HEX},}}")
#: Weak candidates: a random-looking string of 40 characters, and the address of a service.
_LONE_SECRET = re.compile(r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
_ENDPOINT = re.compile(r"\b(?:https?|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb)://[^\s\"'<>]+")

Span = tuple[int, int]
KINDS = ("assign", "access", "hex", "secret", "endpoint")


def strong_spans(text: str) -> dict[str, list[Span]]:
    """Spans of each kind that need no other part, as code points with an exclusive end."""
    lowered = text.lower()
    may_assign = any(word in lowered for word in ("passw", "secret", "token", "api"))
    return {
        "assign": [m.span() for m in _ASSIGNED.finditer(text) if len(m[2]) >= MIN_ASSIGNED] if may_assign else [],
        "access": [m.span() for m in _ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS],
        "hex": [m.span() for m in _HEX.finditer(text)],
    }


def _near(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that lie within SCOPE_CHARS of any of ``others``, which are in order of start."""
    starts = [start for start, _ in others]
    # Spans of different kinds may contain each other, so ends are not in order; their maximum so far is.
    ends = list(accumulate((end for _, end in others), max))
    return [(start, end) for start, end in spans
            if bisect_right(starts, end + SCOPE_CHARS) > bisect_left(ends, start - SCOPE_CHARS)]


def linked_spans(text: str, strong: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Weak candidates with a complementary part in scope: a lone secret beside an access
    identifier, and an endpoint beside an identifier that has a secret."""
    if not strong["access"]:
        return {"secret": [], "endpoint": []}
    taken = sorted(span for spans in strong.values() for span in spans)
    lone = [m.span() for m in _LONE_SECRET.finditer(text)]
    lone = [(a, b) for a, b in lone if not any(start < b and a < end for start, end in taken)]
    secrets = _near(lone, strong["access"])
    with_secret = _near(strong["access"], sorted(secrets + strong["assign"] + strong["hex"]))
    return {"secret": secrets, "endpoint": _near([m.span() for m in _ENDPOINT.finditer(text)], with_secret)}


def find_spans(text: str | None) -> list[tuple[int, int, int]]:
    """All secrets of a text as (start, end, index in KINDS), by start and then kind."""
    if not text:
        return []
    strong = strong_spans(text)
    found = strong | linked_spans(text, strong)
    return sorted(((start, end, KINDS.index(kind)) for kind, spans in found.items() for start, end in spans),
                  key=lambda span: (span[0], span[2]))


def _spans_column(text: str | Column) -> Column:
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[kind], "start": start, "end": end} for start, end, kind in find_spans(text)]
                         for text in texts.to_pylist()],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return F.arrow_udf(spans, "array<struct<kind:string,start:bigint,end:bigint>>")(text)


def find_secrets(documents: DataFrame, text_column: str = "text", spans_column: str = "secrets") -> DataFrame:
    """Add every secret of the whole text as ``spans_column``: kind, start and exclusive end in
    code points, in order. Null and empty texts have none."""
    ship_package(documents.sparkSession)
    return documents.withColumn(spans_column, _spans_column(text_column))


def redacted(text: str | None) -> str | None:
    """The text with every secret replaced by the name of its kind in brackets."""
    spans = find_spans(text)
    if not spans:
        return text
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the secrets in every text; all rows and other columns stay as they are."""
    ship_package(documents.sparkSession)

    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([redacted(text) for text in texts.to_pylist()], pa.string())

    return documents.withColumn(text_column, F.arrow_udf(clean, "string")(text_column))
