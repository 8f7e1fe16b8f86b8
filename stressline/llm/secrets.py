"""Credentials in text: known forms by pattern, unknown ones by sliding-window entropy."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.sources.tables import read_table

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Strings that may be random keys: long runs of key characters.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Bits per character that a window of each character class needs; digits alone are never a key.
MIN_ENTROPY = {"hex": 3.0, "alphanumeric": 3.5, "base64": 3.7}
# Long strings that are known to be harmless: identifiers in 8-4-4-4-12 form, and words joined by
# dashes, underscores or slashes with a number at most.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[=/_+-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]+)([=/_+-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[=/_+-]*"
)
# Parts of strings that are known to be harmless; what stands before and after them may still be a key.
PLACEHOLDER = re.compile(r"example|placeholder|x{8,}|X{8,}|0{12,}|1234567890")

# c * log2(c) for each count that a window can hold.
COUNT_BITS = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def character_class(text: str) -> str | None:
    """The narrowest class that holds a candidate, or None where it can't be a random key."""
    if not any(c.isdigit() for c in text) or not any(c.isalpha() for c in text):
        return None
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
        return "hex"
    return "alphanumeric" if text.isalnum() else "base64"


def candidates(text: str) -> Iterator[tuple[int, str]]:
    """Start and characters of the strings that may be random keys, without placeholders."""
    for match in CANDIDATE.finditer(text):
        start = match.start()
        for known in PLACEHOLDER.finditer(text, start, match.end()):
            yield start, text[start : known.start()]
            start = known.end()
        yield start, text[start : match.end()]


def entropy_spans(text: str) -> Iterator[tuple[int, int]]:
    """Maximal stretches of candidate strings whose every character lies in a high-entropy window.

    The window's character counts change by one character in and one out, so a string takes time in
    proportion to its length.
    """
    for start, word in candidates(text):
        kind = character_class(word) if len(word) >= WINDOW else None
        if kind is None or ALLOWED.fullmatch(word):
            continue
        counts: dict[str, int] = {}
        bits, begun, end = 0.0, None, 0
        for i, char in enumerate(word):
            n = counts.get(char, 0)
            counts[char] = n + 1
            bits += COUNT_BITS[n + 1] - COUNT_BITS[n] if n < WINDOW else 0.0
            if i >= WINDOW - 1:
                if math.log2(WINDOW) - bits / WINDOW >= MIN_ENTROPY[kind]:
                    first = i - WINDOW + 1
                    if begun is not None and first > end:
                        yield start + begun, start + end
                        begun = None
                    begun, end = first if begun is None else begun, i + 1
                gone = word[i - WINDOW + 1]
                n = counts[gone]
                counts[gone] = n - 1
                bits += COUNT_BITS[n - 1] - COUNT_BITS[n]
        if begun is not None:
            yield start + begun, start + end


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start and then by kind.

    Patterns match from left to right without overlap within a kind; an assignment whose value is
    shorter than 6 characters is dropped. A high-entropy stretch that a pattern's span already
    covers is not repeated.
    """
    if not text:
        return []
    # Only A-Z fold, so positions in the folded text are those of the text.
    folded = text.lower() if text.isascii() else text.encode().lower().decode()
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(folded) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = list(spans)
    for start, end in entropy_spans(text):
        if not any(s <= start and end <= e for _, s, e in known):
            spans.append(("entropy", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(texts: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t)] for t in texts], dtype=object)


def mask(text: str | None) -> str | None:
    """``text`` with every secret replaced by a label; overlapping secrets get the first one's."""
    if not text:
        return text
    kept, at = [], 0
    for kind, start, end in find_spans(text):
        if start >= at:
            kept += [text[at:start], f"<{kind} removed>"]
        at = max(at, end)
    return "".join(kept) + text[at:]


def masked_text(texts: pd.Series) -> pd.Series:
    return pd.Series([mask(t) for t in texts], dtype=object)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``spans``, an array of (kind, start, end) in code points, end exclusive.

    Kinds: ``assign`` (a value given to a password, secret, token or key), ``access`` (cloud access
    ids), ``hex`` (24 or more hex digits) and ``entropy`` (random-looking strings). NULL and empty
    texts have no spans. Whole texts are scanned; rows never leave their partition.
    """
    return docs.withColumn("spans", F.pandas_udf(secret_spans, "array<struct<kind:string,start:int,end:int>>")(text))


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a label such as ``<hex removed>``.

    All rows and columns stay; NULL and empty texts stay as they are.
    """
    return docs.withColumn(text, F.pandas_udf(masked_text, "string")(text))


def _joined(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many secrets of each known form it has, and where all secrets lie."""
    docs = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    of = "cast(size(filter(spans, s -> s.kind = '{0}')) as bigint) as n_{0}"
    return docs.selectExpr(
        "doc_id", *[of.format(kind) for kind in KINDS[:3]],
        f"sha2({_joined("filter(spans, s -> s.kind <> 'entropy')")}, 256) as base_sha256",
        f"{_joined('spans')} as spans",
    )
