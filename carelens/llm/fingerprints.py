"""Document fingerprints that add up: a homomorphic multiset hash of passages.

The multiset of a text holds its paragraphs (lines) and the short passages that they are
cut into. Each is hashed to 128 lanes of +1 or -1, and a fingerprint is the sum of all
lanes modulo 2**32, more than any text has passages. So the order of paragraphs does not
matter but that within them does, paragraphs are added or taken away without the rest of
the text, and the distance of two fingerprints shows how much two texts do not share.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 128
PASSAGES_AT_ONCE = 1 << 16

# Up to 24 characters within a sentence or line, with the marks that end it: a text of one
# line then has several passages too, and an edit changes only those it touches. Line ends
# and the blanks around a passage are no part of it, so it counts the same in every place.
PASSAGE = re.compile(r"\S[^.!?\r\n]{0,23}+[.!?]*")
PARAGRAPH = re.compile(r"\S[^\r\n]*")
PARAGRAPH_SEED = 1


def fingerprint(text: str | None) -> np.ndarray:
    """The fingerprint of a text; that of a blank or null text is all zeros."""
    total = np.zeros(LANES, np.int64)
    for pattern, seed in ((PASSAGE, 0), (PARAGRAPH, PARAGRAPH_SEED)):
        passages = pattern.findall(text or "")
        for start in range(0, len(passages), PASSAGES_AT_ONCE):
            part = passages[start:start + PASSAGES_AT_ONCE]
            bits = np.frombuffer(b"".join([xxhash.xxh3_128_digest(p.rstrip(), seed) for p in part]), np.uint8).reshape(-1, LANES // 8)
            total += 2 * np.unpackbits(bits, axis=1).sum(axis=0, dtype=np.int64) - len(part)
    return total.astype("<u4")


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Estimated share of passages that two texts have in common, 0 to 1; 1 for equal
    fingerprints. With 128 lanes the estimate is off by about a tenth."""
    left, right = left.view("<i4").astype(float), right.view("<i4").astype(float)
    size = left @ left + right @ right
    gap = (left - right + 2 ** 31) % 2 ** 32 - 2 ** 31
    return float(max(0.0, 1 - gap @ gap / size)) if size else 1.0


def _read(value: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(value), "<u4")


def _on_pairs(kind: str, work) -> Column:
    @F.pandas_udf(kind)
    def each(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if a is None or b is None else work(_read(a), _read(b)) for a, b in zip(left, right)],
                         dtype=object if kind == "string" else float)

    return each


def fingerprint_of(text: str | Column) -> Column:
    """Fingerprint column (1,024 hex digits) of a text column."""
    @F.pandas_udf("string")
    def each(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t).tobytes().hex())

    return each(text)


def likeness_of(left: str | Column, right: str | Column) -> Column:
    return _on_pairs("double", likeness)(left, right)


def with_passages(fingerprint_: str | Column, added: str | Column) -> Column:
    """Fingerprint of a text after the passages of another are added to it."""
    return _on_pairs("string", lambda a, b: (a + b).tobytes().hex())(fingerprint_, added)


def without_passages(fingerprint_: str | Column, removed: str | Column) -> Column:
    """Fingerprint of a text after the passages of another are taken away."""
    return _on_pairs("string", lambda a, b: (a - b).tobytes().hex())(fingerprint_, removed)


def compared_with_next(docs: DataFrame) -> DataFrame:
    """For rows (doc_id, text, fingerprint, edited_text, next_fingerprint): n_chars, the
    edited text's hash and fingerprint, and the likeness to it and to the next document."""
    found = docs.withColumn("edited_fingerprint", fingerprint_of("edited_text"))
    return found.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.encode("edited_text", "UTF-8"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness_of("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness_of("fingerprint", "next_fingerprint").alias("near_next"))
