"""Toxicity scores of texts, also where insults are disguised."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.llm.storage import stored

#: What characters stand for in disguised words, besides themselves.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
#: Labelled documents that the classifier is fitted on, at most; what lies beyond changes little.
FIT_ROWS = 20_000
#: Words whose frequency is known when letters that were set apart are put together.
COMMON_WORDS = 50_000
SYMBOLS = 64  # a word's end, 26 letters, and 37 groups of all other letters
STEMS = range(3, 9)  # lengths of the beginnings that may tell a family of words
MAX_WORD = 24  # longer strings are keys, addresses or several words, and not decoded as one word

_EDGE = ".,;:!?\"'()[]{}<>«»“”…*#%&-_/\\~^`="
_REPEATED = re.compile(r"([^\W\d_])\1\1", re.I)
_SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|+])(?:([ .\-_*])(?:[^\W_]|[@$!|+])(?!\w)){3,}(?!\S)")
_DECORATION = re.compile(r"([^\w\s])\1\1+")
_SEPARATORS = re.compile(r"[ .\-_*]")
_STRETCHED = re.compile(r"(.)\1\1+", re.I | re.S)
_DRAWN_OUT = re.compile(r"(.)\1{3,}", re.S)
_LETTERS = re.compile(r"[^\W\d_]{2,}")
_JOINTS = re.compile(rf"(?:[^\w{re.escape(''.join(STANDS_FOR))}]|_)+")  # what neither is nor stands for a letter


def _symbol(char: str) -> int:
    if "a" <= char <= "z":
        return ord(char) - 96
    return 27 + ord(char) % 37 if char.isalpha() else 0


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each three characters follow one another in the words of all texts.

    Counts are summed on the executors; the driver gets one number per trigram of the
    ``SYMBOLS`` that characters are mapped to, however long the corpus is.
    """
    table = np.fromiter((_symbol(chr(c).lower()[:1]) for c in range(0x3000)), np.int64, 0x3000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                codes = np.frombuffer(f"  {text.as_py() or ''} ".encode("utf-32-le", "replace"), np.uint32)
                s = table[np.minimum(codes, 0x2FFF)]
                grams = (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]
                total += np.bincount(grams[s[1:-1] + s[2:] > 0], minlength=SYMBOLS**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["gram", "n"])

    sums = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.zeros(SYMBOLS**3, np.int64)
    for gram, n in sums.collect():
        counts[gram] = n
    return counts


def common_words(docs: DataFrame, *, limit: int = COMMON_WORDS) -> dict[str, int]:
    """The ``limit`` most frequent words of all texts in lower case, with how often they occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                found.update((text.as_py() or "").lower().split())
            words = [w for w in found if len(w) <= MAX_WORD and w.isalpha()]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], ["word", "n"])

    sums = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return dict(sums.orderBy(F.desc("n"), "word").limit(limit).collect())


class WordRestorer:
    """Reads disguised words back under a character language model.

    A word is disguised if digits or symbols stand among its letters, if a letter is repeated
    three times or more, or if its letters are set apart. Its characters span a lattice: each may
    stand for itself or for the letters of ``STANDS_FOR``, and a run of one character for one or
    two of it. The Viterbi algorithm finds the path that the model holds likeliest.

    Where letters are set apart, each gap may also part two words. Characters alone don't tell
    where a word ends, so ``words``, the frequencies of common words, decide on that.
    """

    def __init__(self, counts: np.ndarray, words: Mapping[str, int] | None = None) -> None:
        cube = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.01
        chance = np.log(cube / cube.sum(axis=2, keepdims=True))
        seen = counts.sum()
        # paths of different lengths compare by how much likelier than usual their letters are
        usual = float((chance.ravel() * counts).sum() / seen) if seen else -math.log(SYMBOLS)
        self._gain = (chance - usual).astype(np.float32)
        self._known: dict[str, str] = {}
        total = sum(words.values()) if words else 1
        self._chance = {word: math.log(n / total) for word, n in (words or {}).items()}
        self._rare = -math.log(total)

    def restore(self, word: str) -> str:
        """The likeliest plain word behind ``word``, in lower case."""
        found = self._known.get(word)
        if found is None:
            if len(self._known) > 100_000:
                self._known.clear()
            found = self._known[word] = self._viterbi(word.lower())
        return found

    def _viterbi(self, word: str) -> str:
        paths = {(0, 0): (0.0, "")}
        for run in re.finditer(r"(.)\1*", word, re.S):
            char = run[1]
            letters = (char if char.isalpha() else "") + STANDS_FOR.get(char, "")
            if not letters:
                continue
            times = (1, 2) if len(run[0]) > 1 else (1,)
            following: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in paths.items():
                for letter in letters:
                    c, x, y, s = _symbol(letter), a, b, score
                    for n in (1, 2)[: times[-1]]:
                        s += float(self._gain[x, y, c])
                        x, y = y, c
                        if (x, y) not in following or following[x, y][0] < s:
                            following[x, y] = s, text + letter * n
            paths = following or paths
        return max((s + float(self._gain[a, b, 0]), text) for (a, b), (s, text) in paths.items())[1]

    def restore_spaced(self, letters: str) -> list[str]:
        """The likeliest plain words behind characters that were set apart, given without the gaps.

        A word that is not among the common ones is the less likely the longer it is.
        """
        letters = _DRAWN_OUT.sub(r"\1\1\1", letters.lower())
        best: list[tuple[float, int, str]] = [(0.0, 0, "")]
        for end in range(1, len(letters) + 1):
            ways = []
            for start in range(max(0, end - MAX_WORD), end):
                word = letters[start:end]
                if word.isalpha():
                    word = word if word in self._chance else self._unstretched(word)
                elif any(c.isalpha() for c in word):
                    word = self.restore(word)
                chance = self._chance.get(word, self._rare - (end - start) * math.log(10))
                ways.append((best[start][0] + chance, start, word))
            best.append(max(ways))
        found, end = [], len(letters)
        while end:
            _, end, word = best[end]
            found.append(word)
        return found[::-1]

    def words(self, text: str) -> set[str]:
        """The distinct words of a text in lower case, disguised ones restored.

        A string too long for one word is parted where it has neither letters nor what stands for
        them, and each part is read as a word.
        """
        found = set()
        repeated = _REPEATED.search(text)
        for match in _SPACED.finditer(text):
            letters = _SEPARATORS.sub("", match[0])
            found.add(self.restore(letters))
            if any(c.isalpha() for c in letters):
                found.update(self.restore_spaced(letters))
        for token in set(text.split()):
            word = token.strip(_EDGE)
            if word.isalpha():
                found.add(self._unstretched(word) if repeated else word.lower())
                continue
            word = _DECORATION.sub("", token).rstrip(".,;:!?")
            if word.isalpha():
                found.add(word.lower())
            elif any(c.isalpha() for c in word):
                short = _STRETCHED.sub(r"\1\1", word)
                for part in [short] if len(short) <= MAX_WORD else _JOINTS.split(token):
                    if part.isalpha():
                        found.add(self._unstretched(part))
                    elif len(part) <= MAX_WORD and any(c.isalpha() for c in part):
                        found.add(self.restore(part))
            found.update(self._unstretched(x) if repeated else x.lower() for x in _LETTERS.findall(token))
        return found

    def _unstretched(self, word: str) -> str:
        """A word of letters alone in lower case, restored if a letter is repeated three times or more."""
        if _REPEATED.search(word):
            short = _STRETCHED.sub(r"\1\1", word)
            if len(short) <= MAX_WORD:
                return self.restore(short)
        return word.lower()


def evidence(words: set[str]) -> set[str]:
    """What a text's words give as evidence: the words, and the stems of longer ones, ending in ``-``."""
    return words | {f"{w[:n]}-" for w in words for n in STEMS if len(w) > n}


def toxic_markers(docs: DataFrame, labels: DataFrame, restorer: WordRestorer, *, fit_rows: int = FIT_ROWS) -> dict[str, float]:
    """Words and stems that give toxic documents away, with the chance that such a document is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows don't count). At most ``fit_rows``
    labelled documents are used, those with the lowest hash of their id, and equal texts count
    once. What 3 % of the toxic documents have and next to no clean one is a marker. For toxic
    documents without any, more are picked one by one: the next is the one that most of them have.
    It must be in nine toxic documents for each clean one. ``fit_rows`` also bounds what the
    driver gathers: what at least two toxic documents have in common, and how many clean ones do.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", (F.col("toxic") > 0).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(fit_rows)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # fit_rows ids at most
        .groupBy(F.xxhash64("text").alias("text_id"), "toxic")
        .agg(F.first("text").alias("text"))
    )
    rows = stored(rows, "labelled-texts")

    def counted(of: DataFrame, wanted: set[str] | None) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast((restorer, wanted))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            restorer, wanted = shared.value
            for batch in batches:
                texts: dict[str, list[int]] = {}
                for text_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    found = evidence(restorer.words(text.as_py() or ""))
                    for marker in found if wanted is None else found & wanted:
                        texts.setdefault(marker, []).append(text_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(texts), pa.string()), pa.array(list(texts.values()), pa.list_(pa.int64()))], ["marker", "texts"]
                )

        return of.select("text_id", "text").mapInArrow(count, "marker string, texts array<long>")

    toxic = counted(rows.where("toxic"), None).groupBy("marker").agg(F.flatten(F.collect_list("texts")).alias("texts"))
    texts = {r["marker"]: frozenset(r["texts"]) for r in toxic.where(F.size("texts") > 1).toLocalIterator()}
    for marker in sorted(texts, key=len, reverse=True):  # a stem must explain more than one word does
        for n in STEMS:
            stem = f"{marker[:n]}-"
            if stem != marker and stem in texts and marker in texts and len(texts[marker]) >= 0.9 * len(texts[stem]):
                del texts[stem]
    clean = counted(rows.where("not toxic"), set(texts)).groupBy("marker").agg(F.sum(F.size("texts")).alias("n"))
    in_clean = {r["marker"]: r["n"] for r in clean.toLocalIterator()}

    left = {m: t for m, t in texts.items() if len(t) >= 9 * in_clean.get(m, 0)}
    n_toxic = len(frozenset().union(*left.values()))
    often = max(4, 0.03 * n_toxic)
    markers = [m for m, t in left.items() if len(t) >= often and len(t) >= 50 * in_clean.get(m, 0)]
    explained = frozenset().union(*(texts[m] for m in markers))
    while left:
        left = {m: rest for m, t in left.items() if len(rest := t - explained) >= max(2, n_toxic / 500)}
        if left:
            markers.append(max(left, key=lambda m: (len(left[m]), len(texts[m]), m)))
            explained = left[markers[-1]]
    return {m: (len(texts[m]) + 0.1) / (len(texts[m]) + in_clean.get(m, 0) + 1) for m in markers}


class MarkerIndex:
    """Finds the markers among the words of a text."""

    def __init__(self, markers: dict[str, float]) -> None:
        self._markers = markers
        self._heads = {m[:2] for m in markers}

    def score(self, words: set[str]) -> float:
        """The chance that any of the markers found is right, a little above zero without one."""
        near = {w for w in words if w[:2] in self._heads}
        clean = 0.99
        for marker in evidence(near) & self._markers.keys():
            clean *= 1 - self._markers[marker]
        return 1 - clean


def toxicity(docs: DataFrame, labels: DataFrame, *, fit_rows: int = FIT_ROWS) -> DataFrame:
    """A score from 0 to 1 for each document: the higher, the likelier it is toxic.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic``; further
    columns are ignored, and a document's score depends on its text alone. Returns ``doc_id`` and
    ``score`` for every row, also for repeated ones and those without ``doc_id``. Null and empty
    texts, and all texts if no label marks a toxic document, get the lowest score.

    The character model and the common words that restore disguised words are counted over all
    documents.
    """
    restorer = WordRestorer(character_counts(docs), common_words(docs))
    markers = toxic_markers(docs, labels, restorer, fit_rows=fit_rows)
    shared = docs.sparkSession.sparkContext.broadcast((restorer, MarkerIndex(markers)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, index = shared.value
        for batch in batches:
            scores = [index.score(restorer.words(text.as_py() or "")) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the third of all documents that a classifier never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_verdicts(docs: DataFrame, labels: DataFrame, *, threshold: float = 0.7) -> DataFrame:
    """Scores learned from two thirds of the labels, with ``held_out`` and ``predicted`` (0 or 1)."""
    scored = toxicity(docs, labels.where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, *, threshold: float = 0.7) -> DataFrame:
    """``docs`` without toxic ones; all other rows stay as they are, also those without ``doc_id``."""
    toxic = toxicity(docs, labels.where(~held_out())).where(F.col("score") >= threshold).select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
