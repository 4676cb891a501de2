"""Fill-in-the-middle training texts: a document is cut twice and its middle is moved to the end.

Cuts fall between units: runs of letters, and every other character alone. To find
them, the characters of many texts are written as one sequence of symbols, a character class and
whether the character starts a run of its class. A wavelet matrix over that sequence answers
how often a symbol occurs before a position. Those ranks add up to the number of units that
begin before it, and bisection on that number finds where a wanted unit begins, for all texts at once.

The cuts come from Python; the texts are put together by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Character classes. A symbol is twice the class, plus 1 where a run of the class begins.
OTHER, LETTER, DIGIT, SPACE = range(4)
_CLASS = np.array([LETTER if chr(c).isalpha() else DIGIT if chr(c).isdigit() else SPACE if chr(c).isspace() else OTHER for c in range(128)] + [OTHER], np.uint8)
#: Characters that are looked at together; a longer text is looked at alone.
CHARS = 1_000_000


class WaveletMatrix:
    """Counts of any symbol before any position of a sequence, in two bits of memory for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for level in reversed(range(bits)):
            ones = (symbols >> level & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.zeros(len(words), np.int64)
            np.cumsum(np.bitwise_count(words[:-1]), dtype=np.int64, out=before[1:])
            self.levels.append((level, words, before, len(symbols) - int(np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each position of ``at``."""
        ends = np.stack([np.zeros_like(at), at])
        for level, words, before, zeros in self.levels:
            word = ends >> 6
            below = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & below)
            ends = zeros + ones if symbol >> level & 1 else ends - ones
        return ends[1] - ends[0]


def locate_cuts(texts: list[str], first: np.ndarray, second: np.ndarray, runs: tuple[int, ...] = (LETTER,)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the characters before the nearer and the farther of two cuts.

    A text of ``n`` units is cut after ``first % (n + 1)`` and ``second % (n + 1)`` of them. Classes in ``runs``
    form one unit for each run; all other characters are units of their own.
    """
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate([[0], ends[:-1]])
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _CLASS[np.minimum(points, 128)]
    begins = np.ones(len(kinds) + 1, bool)
    begins[1:-1] = kinds[1:] != kinds[:-1]
    begins[starts] = True  # also where the text before ends in the same class
    matrix = WaveletMatrix(2 * kinds + begins[:-1], bits=3)
    counted = [2 * k + 1 for k in range(4)] + [2 * k for k in range(4) if k not in runs]

    def units_before(at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(symbol, at) for symbol in counted)

    before = units_before(starts)
    units = units_before(ends) - before
    cuts = np.sort(np.stack([first % (units + 1), second % (units + 1)]), axis=0)
    # The last position with no more units before it is where the next unit begins, or the end.
    low, high = np.stack([starts, starts]), np.stack([ends, ends])
    while (low < high).any():
        middle = (low + high + 1) // 2
        fits = units_before(middle.ravel()).reshape(middle.shape) - before <= cuts
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return units, low[0] - starts, low[1] - starts


def parts_by_size(texts: pd.Series, most: int = CHARS) -> Iterator[slice]:
    """Slices of ``texts`` with at most ``most`` characters each, or one longer text."""
    start, held = 0, 0
    for i, size in enumerate(texts.str.len()):
        if i > start and held + size > most:
            yield slice(start, i)
            start, held = i, 0
        held += size
    if start < len(texts):
        yield slice(start, len(texts))


def cuts(text: Column, first: Column, second: Column) -> Column:
    """Struct column: ``units``, and the characters before the nearer (``near``) and the farther cut (``far``)."""

    @F.pandas_udf("struct<units bigint, near bigint, far bigint>")
    def find(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, one, two in batches:
            found = [locate_cuts(texts.iloc[s].tolist(), one.iloc[s].to_numpy(np.int64), two.iloc[s].to_numpy(np.int64)) for s in parts_by_size(texts)]
            columns = np.concatenate([np.stack(f) for f in found], axis=1) if found else np.zeros((3, 0), np.int64)
            yield pd.DataFrame(dict(zip(("units", "near", "far"), columns)))

    return find.asNondeterministic()(text, first, second)


def fill_in_middle(docs: DataFrame, seed: str = "1:", plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``doc_id``, ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for rows of ``doc_id`` and ``text``.

    Everything random about a document comes from the SHA-256 of ``seed`` and its id, so equal ids are cut by the same draws.
    ``plain`` percent of the texts stay as they are, and so does a text that is empty or holds a marker; a null
    text counts as empty and a null id as ``''``. Of the others, ``suffix_first`` percent get the form ``spm``, with the
    suffix before the prefix, and the rest ``psm``. The middle always comes last. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.greatest(*[F.contains(text, F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)])
    form = F.when((text == "") | marked | (draw[2] % 100 >= 100 - plain), "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select("doc_id", text.alias("text"), form.alias("form"), cuts(text, draw[0], draw[1]).alias("cut"))
    near, far = F.col("cut.near").cast("int"), F.col("cut.far").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), near))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", far + 1, F.char_length("text")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", near + 1, far - near))
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    moved = F.col("form") != "plain"
    return rows.select(
        "doc_id", "cut.units", "form",
        F.when(moved, F.col("cut.near")).alias("prefix_chars"), F.when(moved, F.col("cut.far") - F.col("cut.near")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that an output of the given form was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    # What precedes the first marker is empty; then come the pieces in the order of the form.
    pieces = F.split(output, "<[PSM]>")
    return F.when(form == "plain", output).when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2])).otherwise(F.concat(pieces[2], pieces[3], pieces[1]))
