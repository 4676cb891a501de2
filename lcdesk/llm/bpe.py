"""Byte-pair encoding of whole texts and decoding back, from a tokenizer file.

The file is the JSON form of a BPE tokenizer whose words end in a suffix:
texts are normalised (NFC, lower case), split into words, and each word's bytes
are merged by rank. A word is held as an array of its parts and one with the rank of
each boundary between two parts. The smallest rank is looked for again and
again; its boundary is deleted and the two neighbouring ranks are refreshed.
Scanning a short array beats any cleverer structure. A word too long for that is
merged through a heap, with the same result.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from lcdesk.llm.common import in_parts

#: Rank of two parts that do not merge.
NEVER = 1 << 40
#: Fills the rows of shorter words; no pair with it merges.
NO_PART = (1 << 31) - 1
#: Words with more bytes than this go through the heap.
SHORT = 64
#: str.split() splits at these too, which the pattern may take as part of a word.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Words merged at once, and characters of text encoded at once.
ROWS, CHARS = 20_000, 1_000_000
#: Distinct pieces of text a task remembers before it starts over, which bounds its memory.
REMEMBERED = 200_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next free one from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Codec:
    """Encodes and decodes with the vocabulary, merges, suffix and split pattern of one file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or spec["decoder"]:
            raise ValueError("this tokenizer file is of a kind that is not supported")
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        #: Rank of two adjacent parts by both ids, and the id of what they merge into by rank.
        self.ranks = {ids[a] << 32 | ids[b]: i for i, (a, b) in enumerate(pairs)}
        self.results = np.array([ids[a + b] for a, b in pairs])
        self.pairs = np.array([*sorted(self.ranks), np.iinfo(np.int64).max])
        self.pair_ranks = np.array([*(self.ranks[p] for p in self.pairs[:-1].tolist()), NEVER])
        #: Ids of single bytes, inside a word and at its end.
        letters = byte_letters()
        self.inner, self.last = np.array([ids[c] for c in letters]), np.array([ids[c + suffix] for c in letters])
        self.words = regex.compile(split["pattern"]["Regex"])
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {t: array("I", [i]).tobytes() for t, i in added.items()}
        self.markers = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.tokens = {i: t for t, i in (ids | added).items()}
        self.known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of adjacent parts."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NEVER)

    def merged(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each word's bytes after all merges.

        Short words are merged together, one row each: in every step, each
        row that has a merge left gives up one boundary, so the rows stay equally long.
        """
        out: list[bytes] = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda w: len(words[w]))
        while order and len(words[order[-1]]) > SHORT:
            w = order.pop()
            out[w] = array("I", self._merged_by_heap(words[w])).tobytes()
        for start in range(0, len(order), ROWS):
            rows = np.array(order[start : start + ROWS])
            size = np.array([len(words[w]) for w in rows])
            text = np.frombuffer(b"".join([words[w].ljust(size[-1], b"\0") for w in rows]), np.uint8).reshape(len(rows), size[-1])
            parts = np.where(np.arange(size[-1]) < size[:, None], self.inner[text], NO_PART)
            every = np.arange(len(rows))
            parts[every, size - 1] = self.last[text[every, size - 1]]
            ranks = self._ranks(parts[:, :-1], parts[:, 1:])
            while len(rows):
                i = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
                every = np.arange(len(rows))
                least = ranks[every, i] if ranks.shape[1] else np.full(len(rows), NEVER)
                done = least == NEVER
                if done.any():
                    ends = parts[done].astype("<u4")
                    for w, ids, n in zip(rows[done].tolist(), ends, (parts[done] != NO_PART).sum(axis=1).tolist()):
                        out[w] = ids[:n].tobytes()
                    going = ~done
                    rows, parts, ranks, i, least = rows[going], parts[going], ranks[going], i[going], least[going]
                    every = np.arange(len(rows))
                if not len(rows):
                    break
                parts[every, i] = self.results[least]
                width = ranks.shape[1]
                held = np.arange(width + 1)
                parts = parts[held != i[:, None] + 1].reshape(len(rows), width)
                ranks = ranks[held[:-1] != i[:, None]].reshape(len(rows), width - 1)
                for at in (i - 1, i):
                    r = np.flatnonzero((at >= 0) & (at < width - 1))
                    ranks[r, at[r]] = self._ranks(parts[r, at[r]], parts[r, at[r] + 1])
        return out

    def _merged_by_heap(self, word: bytes) -> list[int]:
        parts = [*self.inner[list(word[:-1])].tolist(), int(self.last[word[-1]])]
        after, before, gone = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)], -1

        def rank(a: int, b: int) -> int | None:
            return self.ranks.get(parts[a] << 32 | parts[b]) if a >= 0 and b < len(parts) else None

        heap = [(r, i) for i in range(len(parts)) if (r := rank(i, i + 1)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if parts[i] == gone or rank(i, after[i]) != r:
                continue  # one of the two parts has merged with another since
            j = after[i]
            parts[i], parts[j], after[i] = int(self.results[r]), gone, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if (r := rank(a, b)) is not None:
                    heapq.heappush(heap, (r, a))
        return [p for p in parts if p != gone]

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces of text between blanks, each a word or several with punctuation."""
        found = [(p, [p] if p.isascii() and p.isalpha() else self.words.findall(p)) for p in pieces]
        words = list({w for _, ws in found for w in ws})
        ids = dict(zip(words, self.merged([w.encode("utf-8", "surrogatepass") for w in words])))
        self.known.update((p, b"".join([ids[w] for w in ws])) for p, ws in found)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of each text as unsigned 32-bit integers, low byte first."""
        group, chars = [], 0
        for text in texts:
            group.append(text)
            chars += len(text)
            if chars >= CHARS:
                yield from self._encode(group)
                group, chars = [], 0
        yield from self._encode(group)

    def _encode(self, texts: list[str]) -> list[bytes]:
        split = []
        for text in texts:
            pieces, at = [], 0
            for m in self.markers.finditer(text) if any(map(text.__contains__, self.special)) else ():
                pieces += [*self._pieces(text[at : m.start()]), m]
                at = m.end()
            split.append(pieces + self._pieces(text[at:] if at else text))
        new = {p for pieces in split for p in pieces if p.__class__ is str and p not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = {p for pieces in split for p in pieces if p.__class__ is str}
        self._learn(new)
        get = self.known.__getitem__
        return [b"".join([get(p) if p.__class__ is str else self.special[p.group()] for p in pieces]) for pieces in split]

    def _pieces(self, text: str) -> list[str]:
        # Lower case letter by letter: a sigma at a word's end is no special case.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [text] if any(c in text for c in SEPARATORS) else text.split()

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, joined by blanks."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(definition: str) -> Codec:
    return Codec(definition)


def encode_decode(text: str | Column, tokenizer_file: str) -> Column:
    """Struct column (ids binary, decoded string) for a text column; a null text counts as empty.

    ``ids`` holds packed unsigned 32-bit integers, low byte first. The file is
    read here once and sent to the tasks, so it need not exist on the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    @F.pandas_udf("struct<ids binary, decoded string>")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(definition)
        for texts in in_parts(batches):
            ids = list(codec.encode(t or "" for t in texts))
            yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]})
        codec.known.clear()

    return coded.asNondeterministic()(text)
