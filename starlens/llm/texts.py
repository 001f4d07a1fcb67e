"""What the text operators share: words, letter case, and work on Arrow batches.

A *word* is a maximal run of digits, ASCII letters and non-ASCII characters.
Only A-Z are lower-cased. In UTF-8 every non-ASCII character consists of bytes
from 0x80 up, so both rules can be applied byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLICE = 500_000  # texts that a Python worker handles at once: its arrays stay small and in the processor's cache

_GAPS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_TO_SPACE = bytes.maketrans(_GAPS, b" " * len(_GAPS))
_ARROW = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(),
    "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
}
_MULTIPLIER = 0x9E3779B97F4A7C15


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """The words of ``text`` in order, lower-cased; null has none."""
    found = F.array_remove(F.split(lower_ascii(text), NON_WORD), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def keyed(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text``: ``row`` tells texts apart even where doc_id is null or repeated.

    It is computed from the row itself, so a recomputed task gives the same
    key; rows equal in both columns share it, and share their results.
    """
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text")).alias("row"), "doc_id", "text")


def spaced_words(text: str | None) -> bytes:
    """The words of ``text`` as UTF-8, each with one space on either side."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_SPACE).split()
    return b" " + b" ".join(found) + b" " if found else b" "


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], dict],
    columns: dict[str, str],
    text: str = "text",
    max_bytes: int = SLICE,
) -> DataFrame:
    """Apply ``work`` to the rows in slices of about ``max_bytes`` of text.

    ``work`` gets an Arrow batch and returns one list or array per column of
    ``columns`` (name: Spark type), of any common length; columns of other types
    than those in ``_ARROW`` must be Arrow arrays already. A text longer than
    ``max_bytes`` is a slice of its own, so texts are never cut.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes, dtype=np.int64) // max_bytes
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    out = work(batch.slice(start, end - start))
                    arrays = [_as_arrow(out[name], _ARROW.get(kind)) for name, kind in columns.items()]
                    yield pa.RecordBatch.from_arrays(arrays, names=list(columns))

    return rows.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))


def _as_arrow(values, kind: pa.DataType | None) -> pa.Array:
    if kind is None:
        return values
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = 1 << max(20, (n - 1).bit_length())
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        for name, factor in (("up", _MULTIPLIER), ("down", inverse)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def hash_words(texts: list[str | None], first: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words start (one more entry than texts).

    With ``first``, only that many bytes of each word count.

    A word's hash is a polynomial over its bytes, taken as a difference of
    running sums, so a whole slice of texts is hashed without a loop.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass").lower().translate(_TO_SPACE) for t in texts]
    data = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
    inside = np.concatenate(([False], data != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    if first:
        ends = np.minimum(ends, begins + first)
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * down[begins])
    text_starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
    return hashes, np.searchsorted(begins, text_starts)


def text_udf(work: Callable[[list], dict], columns: dict[str, str], max_chars: int = SLICE):
    """A column function that turns a text column into a struct of ``columns``.

    ``work`` gets a list of texts (None for null) of about ``max_chars``
    characters together, or one longer text, and returns a list or array per column.
    """

    def run(texts: pd.Series) -> pd.DataFrame:
        parts, values = [], texts.tolist()
        cuts, size = [0], 0
        for i, text in enumerate(values):
            if size and size + len(text or "") > max_chars:
                cuts.append(i)
                size = 0
            size += len(text or "")
        for start, end in zip(cuts, [*cuts[1:], len(values)]):
            if end > start:
                parts.append(pd.DataFrame(work(values[start:end]), columns=list(columns)))
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=list(columns))

    return F.pandas_udf(run, ", ".join(f"{name} {kind}" for name, kind in columns.items()))
