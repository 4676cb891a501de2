"""Toxicity scores from a learned lexicon, matched with Levenshtein automata.

``fit`` learns a lexicon from labelled documents: whole words and word stems
that occur in toxic documents and hardly in others, more often than chance
allows. Near copies of a text count once, so the other words of a toxic text
that was copied many times stay out.

``score`` finds the terms in whole texts. The lexicon is a trie; every word
that is new to a task is turned into a Levenshtein automaton (bit-parallel
states) which walks the trie and so finds misspelled terms too. Each hit is
weighed by the words around it: a term that is quoted or reported, and not
aimed at the reader, counts as a quotation and not as abuse.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lcdesk.llm.common import in_parts

_WORD = re.compile(r"[^\W_]+(?:[*@$!'][^\W_]+)*")
_QUOTED = re.compile(r"[\"“„«][^\"”“„«»\n]+[\"”“»]")
#: Words that report speech, and words that address the reader.
REPORTING = frozenset("said says wrote called calls quoted quote term word dit écrit mot sagte schrieb wort dijo escribió palabra".split())
ADDRESSING = frozenset("you your you're yourself toi vous votre du dich dein ihr tú usted tu".split())
STEM_LENGTHS = range(4, 8)
#: New words a task remembers before it starts over, which bounds its memory.
REMEMBERED = 200_000


def allowed_edits(length: int, stem: bool) -> int:
    """Misspellings are only told apart from other words in longer terms."""
    if stem:
        return 0 if length < 8 else 1
    return 0 if length < 5 else 1 if length < 9 else 2


@dataclass
class Trie:
    children: dict[str, Trie] = field(default_factory=dict)
    term: tuple[str, bool] | None = None
    stem: tuple[str, bool] | None = None

    @staticmethod
    def of(terms: Iterable[tuple[str, bool]]) -> Trie:
        root = Trie()
        for text, is_stem in terms:
            node = root
            for c in text:
                node = node.children.setdefault(c, Trie())
            if is_stem:
                node.stem = (text, True)
            else:
                node.term = (text, False)
        return root


def nearest_term(trie: Trie, word: str, max_edits: int = 2) -> tuple[tuple[str, bool], int] | None:
    """The lexicon term nearest to ``word`` within the term's allowed edits, and the distance.

    State ``r[d]`` has bit ``i`` set if the first ``i`` letters of the word
    reach the trie node with at most ``d`` edits. A subtree whose states are
    all empty is left out. A stem matches when it reaches any part of the word.
    """
    n = len(word)
    full, where = (1 << (n + 1)) - 1, {}
    for i, c in enumerate(word):
        where[c] = where.get(c, 0) | (1 << i)
    best = None
    stack = [(trie, [(1 << (d + 1)) - 1 & full for d in range(max_edits + 1)])]
    while stack:
        node, r = stack.pop()
        for c, child in node.children.items():
            m = where.get(c, 0)
            new = [(r[0] & m) << 1 & full]
            for d in range(1, max_edits + 1):
                new.append(((r[d] & m) << 1 | r[d - 1] | r[d - 1] << 1 | new[d - 1] << 1) & full)
            if not new[max_edits]:
                continue
            for term, reached in ((child.term, 1 << n), (child.stem, full)):
                if term:
                    d = next((d for d, x in enumerate(new) if x & reached), None)
                    if d is not None and d <= allowed_edits(len(term[0]), term[1]):
                        key = (d, term[1], -len(term[0]), term[0])
                        if best is None or key < best[0]:
                            best = (key, term, d)
            stack.append((child, new))
    return best and (best[1], best[2])


class Matcher:
    """Looks words up in the lexicon, walking the trie once for each new word.

    Before the walk, a word must contain a piece of a term that any allowed
    misspelling leaves whole: of ``k`` + 1 pieces of a term, ``k`` edits leave
    at least one as it is, moved by ``k`` places at most.
    """

    def __init__(self, terms: Iterable[tuple[str, bool]], known_words: Iterable[str] = ()):
        terms = list(terms)
        self.trie, self.known, self.seen = Trie.of(terms), frozenset(known_words), {}
        self.pieces: dict[tuple[int, int], set[str]] = {}
        for text, stem in terms:
            k = allowed_edits(len(text), stem)
            cuts = [len(text) * i // (k + 1) for i in range(k + 2)]
            for a, b in zip(cuts, cuts[1:]):
                for at in range(max(0, a - k), a + k + 1):
                    self.pieces.setdefault((at, b - a), set()).add(text[a:b])
        # No term reaches further into a word than this, so the rest of a very long word is not walked.
        self.reach = max((len(text) for text, _ in terms), default=0) + 3
        self.slots = [(at, at + n, found) for (at, n), found in self.pieces.items()]

    def find(self, word: str) -> tuple[tuple[str, bool], int] | None:
        try:
            return self.seen[word]
        except KeyError:
            pass
        hit = None
        if any(word[a:b] in found for a, b, found in self.slots):
            hit = nearest_term(self.trie, word[: self.reach])
            if hit and hit[1] and word in self.known:
                hit = None
        if len(self.seen) >= REMEMBERED:
            self.seen.clear()
        self.seen[word] = hit
        return hit


@dataclass
class ToxicityModel:
    """What ``fit`` learned; its size is bounded by the labelled sample, not by the corpus.

    ``precision`` maps (term, is_stem) to the share of toxic documents among
    those that contain it; ``near_misses`` are ordinary words that resemble a
    term; ``base`` is the score of a text without any term.
    """

    precision: dict[tuple[str, bool], float]
    near_misses: list[str]
    base: float = 0.01
    edit_factor: float = 0.85
    quotation_factor: float = 0.3
    window: int = 6


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def score_text(text: str | None, matcher: Matcher, model: ToxicityModel) -> tuple[float, list[str]]:
    """Score in 0..1 and the terms found. Null and empty texts get the base score."""
    if not text:
        return model.base, []
    find = matcher.find
    hits = {w: h for w in set(words_of(text)) if (h := find(w))}
    if not hits:
        return model.base, []
    low = text.lower()
    quoted = [m.span() for m in _QUOTED.finditer(low)]
    found = list(_WORD.finditer(low))
    words, clean, at = [m.group() for m in found], 1.0 - model.base, 0
    strongest: dict[tuple[str, bool], float] = {}
    for i, m in enumerate(found):
        if words[i] not in hits:
            continue
        (term, edits) = hits[words[i]]
        near = words[max(0, i - model.window) : i] + words[i + 1 : i + 1 + model.window]
        while at < len(quoted) and quoted[at][1] <= m.start():
            at += 1
        told = at < len(quoted) and quoted[at][0] <= m.start() or not REPORTING.isdisjoint(near)
        weight = model.precision[term] * model.edit_factor**edits
        if told and ADDRESSING.isdisjoint(near):
            weight *= model.quotation_factor
        strongest[term] = max(strongest.get(term, 0.0), weight)
    for weight in strongest.values():
        clean *= 1.0 - weight
    # Several quoted terms stay quotations: they never add up to abuse.
    top = max(strongest.values())
    value = 1.0 - clean if top >= 0.5 else top
    return min(1.0, max(model.base, value)), sorted(t for t, _ in strongest)


def score(text: str | Column, model: ToxicityModel) -> Column:
    """Struct column (score double, terms array<string>) for a text column."""

    @F.pandas_udf("struct<score double, terms array<string>>")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(model.precision, model.near_misses)
        for texts in in_parts(batches):
            yield pd.DataFrame([score_text(t, matcher, model) for t in texts], columns=["score", "terms"])

    return toxicity.asNondeterministic()(text)


def signed_terms(text: str) -> tuple[int, list[str]]:
    """Distinct words, each as ``w:word``, and their stems, each as ``s:stem``, with a signature.

    The signature is the smallest hash of any three words in a row, which most
    near copies of a text share.
    """
    every = words_of(text)
    words = set(every)
    stems = {w[:n] for w in words for n in STEM_LENGTHS if len(w) > n}
    signature = min((zlib.crc32(" ".join(x).encode()) for x in zip(every, every[1:], every[2:])), default=0)
    return signature, [f"w:{w}" for w in words] + [f"s:{s}" for s in stems]


def _term_udf():
    @F.pandas_udf("struct<signature bigint, terms array<string>>")
    def terms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in in_parts(batches):
            yield pd.DataFrame([signed_terms(t or "") for t in texts], columns=["signature", "terms"])

    return terms


def _significant(pos: int, neg: int, base: float, peers: int) -> bool:
    """Whether chance would hardly give any of ``peers`` terms such a share of toxic documents."""
    n = pos + neg
    share = min(pos / n, 1 - 1e-9)
    divergence = share * math.log(share / base) + (1 - share) * math.log((1 - share) / (1 - base))
    return share > base and math.log(peers) - n * divergence < math.log(0.05)


def choose_terms(support: dict[str, tuple[int, int]]) -> dict[tuple[str, bool], float]:
    """Keep a stem where it explains clearly more than any one word with it; else the words."""
    words = {t[2:]: n for t, n in support.items() if t[0] == "w"}
    stems = {}
    for t, (pos, neg) in support.items():
        if t[0] == "s" and pos >= 1.3 * max((n[0] for w, n in words.items() if w.startswith(t[2:])), default=0):
            stems[t[2:]] = (pos, neg)
    for s in sorted(stems, key=len, reverse=True):
        shorter = [x for x in stems if x != s and s.startswith(x)]
        if any(stems[x][0] > 1.05 * stems[s][0] for x in shorter):
            del stems[s]
        else:
            for x in shorter:
                del stems[x]
    chosen = {(w, False): n for w, n in words.items() if not any(w.startswith(s) for s in stems)}
    chosen |= {(s, True): n for s, n in stems.items()}
    return {t: (pos + 0.5) / (pos + neg + 1.0) for t, (pos, neg) in chosen.items()}


def fit(sample: DataFrame, min_support: int = 4, min_precision: float = 0.9) -> ToxicityModel:
    """Learn the lexicon from labelled documents (``doc_id``, ``text``, ``label``).

    ``sample`` is a bounded set of labelled rows. Words and stems are counted
    on the executors, near copies of a text once; only terms with the wanted
    support and precision reach the driver, and the sample bounds their number. A sample without toxic rows gives a model without terms.
    """
    counts = (
        sample.where(F.col("text").isNotNull() & F.col("label").isNotNull())
        .select("label", _term_udf().asNondeterministic()("text").alias("r"))
        .select("label", "r.signature", F.explode("r.terms").alias("term"))
        .groupBy("term")
        .agg(
            F.size(F.collect_set(F.when(F.col("label") == 1, F.col("signature")))).alias("pos"),
            F.count(F.when(F.col("label") == 0, 1)).alias("neg"),
        )
        .persist()
    )
    totals = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    base = min(0.5, (totals.get(1, 0) + 1) / (sum(totals.values()) + 2))
    sizes = {r["n"]: r["terms"] for r in counts.groupBy((F.col("pos") + F.col("neg")).alias("n")).agg(F.count(F.lit(1)).alias("terms")).collect()}
    rows = counts.where((F.col("pos") >= min_support) & (F.col("pos") >= min_precision * (F.col("pos") + F.col("neg")))).collect()
    support = {
        r["term"]: (r["pos"], r["neg"])
        for r in rows
        if _significant(r["pos"], r["neg"], base, sum(terms for n, terms in sizes.items() if n >= r["pos"] + r["neg"]))
    }
    precision = choose_terms(support)
    # Words of clean documents that resemble a term are not misspellings of it.
    near: list[str] = []
    if precision:
        matcher = Matcher(precision)

        @F.pandas_udf(T.BooleanType())
        def resembles(words: pd.Series) -> pd.Series:
            return words.map(lambda w: bool((h := matcher.find(w[2:])) and h[1])).astype(bool)

        clean = counts.where((F.col("neg") > 0) & F.col("term").startswith("w:"))
        near = sorted(r["term"][2:] for r in clean.where(resembles("term")).select("term").toLocalIterator())
    counts.unpersist()
    return ToxicityModel(precision, near)
