"""Secrets in texts, and credentials whose parts stand apart.

Three kinds of text are secrets by themselves: values assigned to names such as
``password``, cloud access keys, and long hexadecimal strings. Many credentials
only work in parts: an identifier, a secret and an endpoint. Identifiers, long
random-looking strings and addresses are each too common to report, so these
weak candidates are joined by the intervals they stand in, and reported only
where complementary parts lie within one scope.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.batches import read_documents, with_text_columns

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.I | re.A)
ASSIGN_LENGTH = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")   # 20 characters or more
HEX = re.compile(r"[0-9a-f]{24,}")

# Weak candidates, which are reported only together with others.
IDENTIFIER = re.compile(r"\b(?:client|user|account|tenant|app|key)[_-]?(?:id|name)?[\"']?\x20*[:=]\x20*[\"']?"
                        r"([A-Za-z0-9_.@-]{4,})", re.I | re.A)
ENDPOINT = re.compile(r"\b(?:https?|ftp|jdbc:[a-z]+|[a-z]+sql|mongodb|redis|amqp)://[^\s\"'<>]+", re.A)
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}", re.A)
RANDOM_BITS = 3.5   # entropy per character from which a mixed string looks random
SCOPE = 200         # characters between parts of one credential

KINDS = ["assign", "access", "hex", "identifier", "random", "endpoint"]
Span = tuple[int, int, int]  # start, place in KINDS, end


def _looks_random(value: str) -> bool:
    if not (re.search(r"[0-9]", value) and re.search(r"[a-z]", value) and re.search(r"[A-Z]", value)):
        return False
    n = len(value)
    return -sum(k / n * log2(k / n) for k in Counter(value).values()) >= RANDOM_BITS


def plain_secrets(text: str) -> list[Span]:
    """Spans that are secrets by themselves, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _any_within(begins: np.ndarray, ends: np.ndarray, others: list[Span]) -> np.ndarray:
    """Which intervals have one of ``others`` beside them, at most SCOPE characters away.

    An interval join on sorted bounds. What overlaps an interval is the same text, not a second part.
    """
    if not others:
        return np.zeros(len(begins), bool)
    starts = np.sort([s for s, _, _ in others])
    stops = np.sort([e for _, _, e in others])
    before = stops.searchsorted(begins, "right") > stops.searchsorted(begins - SCOPE, "left")
    after = starts.searchsorted(ends + SCOPE, "right") > starts.searchsorted(ends, "left")
    return before | after


def _overlaps(spans: list[Span], others: list[Span]) -> np.ndarray:
    """Which of ``spans`` share a character with one of ``others``: more of these begin before its end than end by its start."""
    starts, stops = np.sort([s for s, _, _ in others]), np.sort([e for _, _, e in others])
    return (starts.searchsorted([e for _, _, e in spans], "left")
            > stops.searchsorted([s for s, _, _ in spans], "right"))


def linked_parts(text: str, plain: list[Span]) -> list[Span]:
    """Weak candidates that complete a credential.

    A secret is a plain one or a random-looking string. A random-looking string
    counts if an identifier (or access key) or an endpoint is near; identifiers
    and endpoints count if a secret is near that itself counts.
    """
    keys = [x for x in plain if x[1] == 1]
    random = [(m.start(), 4, m.end()) for m in RANDOM.finditer(text) if _looks_random(m[0])]
    if random and plain:
        random = [x for x, yes in zip(random, _overlaps(random, plain)) if not yes]
    if not random and not plain:
        return []
    identifiers = [(m.start(), 3, m.end()) for m in IDENTIFIER.finditer(text)]
    endpoints = [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)]
    bounds = lambda spans: (np.array([s for s, _, _ in spans]), np.array([e for _, _, e in spans]))
    if random:
        begins, ends = bounds(random)
        near = _any_within(begins, ends, identifiers + keys) | _any_within(begins, ends, endpoints)
        random = [x for x, yes in zip(random, near) if yes]
    secrets = [x for x in plain if x[1] != 1] + random
    weak = identifiers + endpoints
    if weak and secrets:
        weak = [x for x, yes in zip(weak, _any_within(*bounds(weak), secrets)) if yes]
    else:
        weak = []
    return random + weak


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` with the secrets in each whole text.

    ``n_assign``, ``n_access`` and ``n_hex`` count plain secrets, whose spans
    ``base_sha256`` digests; ``spans`` lists all spans with the linked parts, as
    kind:start:end in characters. Every row gives a row; null text counts as
    empty and has none. Other columns are not read.
    """
    def compute(texts: list[str]) -> dict:
        plain = [plain_secrets(t) for t in texts]
        everything = [sorted(p + linked_parts(t, p)) for t, p in zip(texts, plain)]
        count = lambda kind: pa.array([sum(k == kind for _, k, _ in p) for p in plain], pa.int64())
        return {"n_assign": count(0), "n_access": count(1), "n_hex": count(2),
                "base_sha256": pa.array([sha256(_listed(p).encode()).hexdigest() for p in plain], pa.string()),
                "spans": pa.array(list(map(_listed, everything)), pa.string())}

    return with_text_columns(docs, keep or ["doc_id"], "text",
                             "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", compute)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_documents(spark, data_dir))
