"""Vector compression by product quantisation over whole numbers.

A vector is scaled to whole numbers and cut into equal parts; each part is replaced by the number of the
nearest entry of its position's codebook. The codebooks are refined in rounds: entries move to
the mean of the parts they stand for. All sums are of whole numbers, so the
result does not depend on how Spark splits the work.

Which entry is nearest is settled by grid cells. A cell is a box of equal side around
many parts. An entry is dominated if another is nearer to every point of the box than it is to any; a task
remembers the other entries for each cell it has met, and measures distances to those only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lcdesk.llm.common import join_small, saved

#: Scaled components beyond this are held at it, so that squared distances fit in 64 bits.
MOST = 2**27 - 1
#: Cells of one part position that a task remembers before it starts over, which bounds its memory.
REMEMBERED = 50_000
#: Vectors that are encoded at once.
ROWS = 5_000


class Cells:
    """The codebook of one part position, with the entries that can be nearest in each grid cell met so far."""

    def __init__(self, book: np.ndarray, shift: int = 5):
        self.book, self.shift = book.astype(np.int64), shift
        self.forget()

    def forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.order = np.zeros((0, len(self.book)), np.uint8)
        self.counts = np.zeros(0, np.int64)

    def learn(self, cells: np.ndarray) -> None:
        """Remember, for each cell, its undominated entries in ascending order, and how many they are."""
        low = (cells.astype(np.int64) << self.shift)[:, None, :]
        high = low + (1 << self.shift) - 1
        least = np.maximum(np.maximum(low - self.book, self.book - high), 0)
        most = np.maximum(self.book - low, high - self.book)
        near = (least * least).sum(axis=2) <= (most * most).sum(axis=2).min(axis=1, keepdims=True)
        self.order = np.concatenate([self.order, np.argsort(~near, axis=1, kind="stable").astype(np.uint8)])
        self.counts = np.concatenate([self.counts, near.sum(axis=1)])

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of each part; the lower entry of equally near ones."""
        if len(self.slots) > REMEMBERED:
            self.forget()
        cells = np.ascontiguousarray(parts >> self.shift, np.int32)
        packed, width = cells.tobytes(), cells.shape[1] * 4
        keys = [packed[i : i + width] for i in range(0, len(packed), width)]
        new = dict.fromkeys(k for k in keys if k not in self.slots)
        if new:
            self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new))))
            self.learn(np.frombuffer(b"".join(new), np.int32).reshape(len(new), -1))
        slots = np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))
        counts, entry, error = self.counts[slots], np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        done = 0
        for size in (1, 2, 4, 8, 16, 32, 64, 128, 256):
            rows = np.flatnonzero((counts > done) & (counts <= size))
            done = size
            if len(rows):
                # Entries past a cell's count are dominated there, so comparing some of them changes nothing.
                tried = np.sort(self.order[slots[rows], :size], axis=1)
                gap = parts[rows, None, :] - self.book[tried]
                distance = (gap * gap).sum(axis=2)
                best = distance.argmin(axis=1)
                entry[rows], error[rows] = tried[np.arange(len(rows)), best], distance[np.arange(len(rows)), best]
        return entry, error


class Encoder:
    """Encodes packed vectors with codebooks of the shape (parts, entries, components)."""

    def __init__(self, books: np.ndarray):
        self.books, self.cells = books, [Cells(b) for b in books]

    def encode(self, packed: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For ``ROWS`` vectors at a time: their parts, and each part's entry and squared distance."""
        parts, _, width = self.books.shape
        for start in range(0, len(packed), ROWS):
            some = packed.iloc[start : start + ROWS]
            x = np.frombuffer(b"".join(some), "<i4").astype(np.int64).reshape(len(some), parts, width)
            found = [c.nearest(x[:, p]) for p, c in enumerate(self.cells)]
            yield x, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def whole_numbers(vector: str | Column, scale: int = 256) -> Column:
    """The components times ``scale``, rounded down, packed as little-endian 32-bit integers."""

    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        x = np.floor(scale * np.array(vectors.tolist(), np.float64))
        rows = np.clip(x, -MOST, MOST).astype("<i4")
        return pd.Series([r.tobytes() for r in rows])

    return pack(vector)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has the table's most common length and only finite components."""
    held = vectors.where(F.size("embedding") > 0)
    size = held.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    fine = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return held.where((F.size("embedding") == (size[0]["n"] if size else 0)) & fine)


def moved_entries(packed: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry at the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape
    sums = [f"s{i}" for i in range(width)]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(books)
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for x, entry, _ in encoder.encode(batch["packed"]):
                for p in range(parts):
                    np.add.at(total[p, :, :width], entry[:, p], x[:, p])
                    total[p, :, width] += np.bincount(entry[:, p], minlength=entries)
        p, e = np.nonzero(total[:, :, width])
        yield pd.DataFrame({"part": p, "entry": e} | dict(zip([*sums, "rows"], total[p, e].T)))

    schema = ", ".join(f"{c} bigint" for c in ["part", "entry", *sums, "rows"])
    found = packed.select("packed").mapInPandas(add_up, schema).groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in [*sums, "rows"]])
    moved = books.copy()
    for r in found.collect():  # one row for each entry of a codebook at most
        moved[r["part"], r["entry"]] = [r[c] // r["rows"] for c in sums]
    return moved


def codebooks(packed: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks, by part, entry and component, learned from all rows of ``vec_id`` and ``packed``.

    They start from the vectors with the smallest ids. Of equal ids, the smaller packed vector comes first.
    A table with fewer vectors than ``entries`` gets smaller codebooks.
    """
    first = packed.orderBy(F.asc_nulls_last("vec_id"), "packed").limit(entries).collect()
    start = np.array([np.frombuffer(r["packed"], "<i4") for r in first], np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components cannot be cut into {parts} equal parts")
    books = start.reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = moved_entries(packed, books)
    return books


def encoded(packed: str | Column, books: np.ndarray) -> Column:
    """Struct column: ``code``, two hex digits for each part, and ``error``, the squared distance to what it stands for."""

    @F.pandas_udf("struct<code string, error bigint>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(books)
        for batch in batches:
            codes, errors = [], [np.zeros(0, np.int64)]
            for _, entry, error in encoder.encode(batch):
                codes += [row.tobytes().hex() for row in entry.astype(np.uint8)]
                errors.append(error.sum(axis=1))
            yield pd.DataFrame({"code": pd.Series(codes, dtype=object), "error": np.concatenate(errors)})

    return encode.asNondeterministic()(packed)


def decoded(code: str, books: np.ndarray) -> np.ndarray:
    """The scaled vector that a code stands for."""
    return books[np.arange(len(books)), np.frombuffer(bytes.fromhex(code), np.uint8)].ravel()


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray | None]:
    """Codes of all usable vectors (``vec_id``, ``label``, ``code``, ``error``), and the codebooks.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. A vector that is null, empty, of another
    length than most, or holds a null or non-finite component gets no row. Repeated rows stay repeated and count each time. A table
    without usable vectors gives no rows and no codebooks.
    """
    packed = saved(usable_vectors(vectors).select("vec_id", "label", whole_numbers("embedding").alias("packed")))
    if packed.isEmpty():
        return packed.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")), None
    books = codebooks(packed, parts, entries, rounds)
    return packed.select("vec_id", "label", encoded("packed", books).alias("r")).select("vec_id", "label", "r.*"), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the summed error of all rows with an equal label; null labels count as equal."""
    codes = saved(codes.withColumn("unlabelled", F.col("label").isNull()).withColumn("group", F.coalesce("label", F.lit(0))))
    totals = codes.groupBy("group", "unlabelled").agg(F.sum("error").alias("label_error"))
    return join_small(codes, totals, ["group", "unlabelled"]).drop("group", "unlabelled")
