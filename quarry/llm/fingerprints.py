"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases at places that only the nearby characters decide, each
phrase gets a name made from its content, and the names are parsed again as a text of
their own.  So equal passages carry equal names inside, whatever stands before them.
Deterministic coin tossing finds the places: a symbol is replaced by the position and
value of the lowest bit in which it differs from its left neighbour, until six values
are left, and the peaks among these start the phrases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Levels of phrases; those of the last are about as long as a sentence.  One more would
# hold paragraphs, of which any edit changes most.
LEVELS = 4
SKETCH = 32
# A phrase of each level covers about three times as much text as one below.
LEVEL_WEIGHTS = 3.0 ** np.arange(LEVELS)
# Texts are parsed side by side, about this many characters at a time.
TOGETHER = 1 << 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SALTS = np.random.default_rng(2).integers(1, 1 << 63, SKETCH, np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _FACTOR
    return x ^ (x >> np.uint64(29))


def phrases(x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of several sequences of symbols that lie one after the
    other, and where each sequence starts among them.  ``first`` has their starts in
    ``x``; no sequence is empty."""
    opens = np.zeros(x.size, bool)
    opens[first] = True
    new = opens.copy()
    new[1:] |= x[1:] != x[:-1]
    at = np.flatnonzero(new)  # a run of one symbol becomes one symbol
    x = _mix(x[at] + np.diff(at, append=x.size).astype(np.uint64) * _FACTOR)
    opens = opens[at]
    first = np.flatnonzero(opens)

    label = x
    for _ in range(4):  # 64 bits, then 7, 4, 3 and six values
        left = np.roll(label, 1)
        left[first] = ~label[first]
        differ = label ^ left
        low = differ & (~differ + label.dtype.type(1))
        label = 2 * np.bitwise_count(low - label.dtype.type(1)) + ((label & low) != 0).view(np.uint8)
    rises = label > np.roll(label, 1)
    rises[first] = True
    falls = np.roll(~rises, -1)
    falls[first - 1] = True
    start = np.flatnonzero(opens | (rises & falls))

    place = np.arange(x.size) - np.repeat(start, np.diff(start, append=x.size))
    names = _mix(np.add.reduceat(_mix(x ^ (place.astype(np.uint64) * _FACTOR)), start))
    return names, np.flatnonzero(opens[start])


def fingerprints(texts: list[str]) -> list[str]:
    """For each text, sketches of its phrase names on each level as hexadecimal digits.
    Equal texts have equal fingerprints; the empty text has an empty one.  A text has no
    further level once a single phrase covers it."""
    out = [""] * len(texts)
    part: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        if text:
            part.append(i)
            size += len(text)
        if part and (size >= TOGETHER or i == len(texts) - 1):
            _parse(texts, part, out)
            part, size = [], 0
    return out


def _parse(texts: list[str], part: list[int], out: list[str]) -> None:
    x = np.frombuffer("".join(texts[i] for i in part).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    first = np.cumsum([0, *(len(texts[i]) for i in part[:-1])])
    open_ = np.ones(len(part), bool)
    for _ in range(LEVELS):
        x, first = phrases(x, first)
        sketch = np.stack([np.minimum.reduceat(x * salt, first) for salt in _SALTS], axis=1)
        sketch = (_mix(sketch) >> np.uint64(48)).astype(">u2")
        for k in np.flatnonzero(open_):
            out[part[k]] += sketch[k].tobytes().hex()
        open_ &= np.diff(first, append=x.size) > 1


def likeness(a: str, b: str) -> float:
    """Estimated share of phrases that two texts have in common, from 0 to 1; levels
    count by the length of their phrases."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(s), ">u2").reshape(-1, SKETCH) for s in (a, b))
    both = min(len(x), len(y))
    weights = LEVEL_WEIGHTS[:max(len(x), len(y))]
    return float(((x[:both] == y[:both]).mean(axis=1) * weights[:both]).sum() / weights.sum())


@F.arrow_udf(T.StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(fingerprints([t or "" for t in texts.to_pylist()]), pa.string())


@F.arrow_udf(T.DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([likeness(x or "", y or "") for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of each whole text; null counts as empty."""
    return _fingerprints(text.cast("string"))


def likeness_of(a: Column, b: Column) -> Column:
    """How alike the texts behind two fingerprint columns are."""
    return _likeness(a, b)
