"""Benchmark passages in documents, found by meaning first and word order second.

Passages are TF-IDF vectors over hashed words. A randomised SVD, whose products Spark sums over
partitions, gives every word a short latent vector. All passages of all documents, at several window
lengths, are compared by cosine with every benchmark item, a long item in pieces of about a
passage each; what is close is then checked word by word: the longest common subsequence must hold
most of the whole item, and for a loose match, such as a paraphrase, the item's answer too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.storage import stored
from wellspark.llm.sums import summed
from wellspark.llm.words import text_bytes, texts_in_groups, word_hashes

#: Places that words share, latent dimensions, and words in a passage that they are fitted on.
TERMS, DIMENSIONS, PASSAGE = 1 << 15, 32, 45
#: Words in a window and between two when searching for items of up to so many words.
SCALES = [*((n, 1, n) for n in range(1, 9)), (12, 3, 14), (20, 6, 25), (34, 10, 42), (50, 14, 1 << 40)]
#: The cosine from which a passage is checked; the share of an item that is a leak by itself, and with its answer.
NEAR, SURE, LIKELY = 0.65, 0.8, 0.6
#: Items of fewer words have no loose match: a few common words in order are no paraphrase.
LOOSE_WORDS = 9
#: Words whose latent vectors are summed at a time.
STRETCH = 1 << 12
LEAK = "array<struct<item_id:long,overlap:double>>"


def _places(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(TERMS - 1)).astype(np.int64)


def _windows(offsets: np.ndarray, size: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the windows over texts of so many words; a text's last ends with it."""
    length = np.diff(offsets)
    count = np.where(length > 0, np.maximum(0, -(-(length - size) // step)) + 1, 0)
    turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    last = np.repeat(offsets[1:], count)
    start = np.maximum(np.minimum(np.repeat(offsets[:-1], count) + turn * step, last - size), np.repeat(offsets[:-1], count))
    return start, np.minimum(start + size, last)


def _running(vectors: np.ndarray) -> np.ndarray:
    """The sums of the first 0, 1, ... vectors, as columns."""
    total = np.zeros((vectors.shape[1], len(vectors) + 1), np.float32)
    np.cumsum(np.ascontiguousarray(vectors.T), 1, out=total[:, 1:])
    return total


class _Product:
    """Products of the passages' matrix A, each one pass over all passages, summed over partitions."""

    def __init__(self, texts: DataFrame):
        """texts: the places of every text's words, as 16-bit numbers."""
        self.texts = texts

    def _sum(self, part, rows: int, size: int) -> np.ndarray | None:
        def run(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
            total = None
            for batch in texts_in_groups(batches, 1 << 19):
                texts = [np.frombuffer(text.as_buffer(), "<u2") for text in batch.column("places")]
                length = -(-np.array([len(text) for text in texts]) // PASSAGE) * PASSAGE
                passages = np.full(length.sum(), TERMS, np.uint16)  # a text's last passage is filled up
                for text, at in zip(texts, np.cumsum(length) - length, strict=True):
                    passages[at : at + len(text)] = text
                passages = passages.reshape(-1, PASSAGE)
                total = np.zeros((rows, size)) if total is None else total
                for k in range(0, len(passages), 1024):  # what is worked on stays in the processor's cache
                    part(total, passages[k : k + 1024])
            return None if total is None else total.ravel()

        found = summed(self.texts, run)
        return None if found is None else found.reshape(rows, size)

    def frequencies(self) -> np.ndarray | None:
        """The number of passages with each word's place, and of all passages as the last."""

        def part(total: np.ndarray, passages: np.ndarray) -> None:
            passages = np.sort(passages, 1)
            first = np.ones(passages.shape, bool)
            first[:, 1:] = passages[:, 1:] != passages[:, :-1]
            total[:TERMS, 0] += np.bincount(passages[first], minlength=TERMS + 1)[:TERMS]
            total[TERMS, 0] += len(passages)

        found = self._sum(part, TERMS + 1, 1)
        return None if found is None else found[:, 0]

    @staticmethod
    def _latent(weights: np.ndarray, basis: np.ndarray):
        """A function that gives the rows of A basis for some passages."""
        weighted = np.vstack([basis * weights[:, None], np.zeros((1, basis.shape[1]))]).astype(np.float32)
        ones = np.ones((1, PASSAGE), np.float32)
        return lambda passages: (ones @ weighted.take(passages, 0))[:, 0]

    def there_and_back(self, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """A^T (A basis)."""
        latent = self._latent(weights, basis)

        def part(total: np.ndarray, passages: np.ndarray) -> None:
            order = np.argsort(passages.ravel(), kind="stable")
            own, first = np.unique(passages.ravel()[order], return_index=True)
            total[own] += np.add.reduceat(latent(passages)[order // PASSAGE], first, 0)

        return self._sum(part, TERMS + 1, basis.shape[1])[:TERMS] * weights[:, None]

    def power(self, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """(A basis)^T (A basis)."""
        latent = self._latent(weights, basis)

        def part(total: np.ndarray, passages: np.ndarray) -> None:
            found = latent(passages)
            total += found.T @ found

        return self._sum(part, basis.shape[1], basis.shape[1])


def latent_words(documents: DataFrame) -> np.ndarray:
    """The latent vector of every word's place, by a randomised SVD of the passages of all distinct texts."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts_in_groups(batches):
            words, at = word_hashes(*text_bytes(batch.column("text")))
            held = _places(words).astype("<u2")
            texts = [held[a:b].tobytes() for a, b in zip(at, at[1:], strict=False) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["places"])

    product = _Product(stored(documents.select("text").mapInArrow(places, "places binary").distinct(), "passages"))
    seen = product.frequencies()
    random = np.random.default_rng(1).standard_normal((TERMS, DIMENSIONS)).astype(np.float32)
    if seen is None:
        return random
    weights = np.log((2 + seen[-1]) / (1 + seen[:-1])).astype(np.float32)
    basis, _ = np.linalg.qr(product.there_and_back(weights, random))
    power, turn = np.linalg.eigh(product.power(weights, basis))
    # Each direction counts the same, so that common words do not make all passages alike.
    latent = basis @ turn / np.sqrt(np.maximum(power, max(power.max() * 1e-6, 1e-30)))
    # A word that the passages say nothing of is like no other, but still like itself.
    length = np.linalg.norm(latent, axis=1, keepdims=True)
    latent = np.where((seen[:-1, None] == 0) | (length <= length.max() * 1e-9), random, latent)
    # Rare words count by their rarity, also where the main directions hardly show them.
    return (weights[:, None] * latent / np.linalg.norm(latent, axis=1, keepdims=True)).astype(np.float32)


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """The length of the longest common subsequence, with one bit for every word of the item."""
    place: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        place[word] = place.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        match = row & place.get(word, 0)
        row = (row + match | row - match) & full
    return len(item) - row.bit_count()


class BenchmarkIndex:
    """The items' latent vectors and words, against which texts are searched."""

    def __init__(self, item_ids: list[int], texts: list[str], answers: list[str | None], vectors: np.ndarray):
        self.vectors = vectors
        words, at = word_hashes(*text_bytes(pa.array(texts, pa.string())))
        told, told_at = word_hashes(*text_bytes(pa.array(answers, pa.string())))
        self.items = [
            (i, words[a:b], told[c:d])
            for i, a, b, c, d in zip(item_ids, at, at[1:], told_at, told_at[1:], strict=False) if b > a
        ]
        self.length = np.array([len(w) for _, w, _ in self.items])
        self.held = np.zeros((len(self.items), TERMS), bool)
        for k, (_, item, _) in enumerate(self.items):
            self.held[k, _places(item)] = True
        self.scales, least = [], 0
        for size, step, most in SCALES:
            pieces = [
                (k, piece) for k, (_, w, _) in enumerate(self.items) if least < len(w) <= most
                for piece in np.array_split(w, max(1, round(len(w) / size)))
            ]
            least = most
            if pieces:
                latent = np.stack([vectors[_places(piece)].sum(0) for _, piece in pieces])
                chosen = np.array([k for k, _ in pieces])
                self.scales.append((size, step, chosen, latent / (np.linalg.norm(latent, axis=1, keepdims=True) + 1e-9)))

    def leaks(self, words: np.ndarray, offsets: np.ndarray) -> list[dict[int, float]]:
        """For every text, the items that it holds, with the share of each that it has in order."""
        found: list[dict[int, float]] = [{} for _ in offsets[1:]]
        places = _places(words)
        scales = [(*scale, *_windows(offsets, *scale[:2])) for scale in self.scales]
        for low in range(0, len(words), STRETCH):
            total = _running(self.vectors[places[low : low + STRETCH + SCALES[-1][0]]])
            for size, _, chosen, latent, start, end in scales:
                a, b = np.searchsorted(start, [low, low + STRETCH])
                passages = total[:, end[a:b] - low] - total[:, start[a:b] - low]
                passages /= np.sqrt((passages * passages).sum(0)) + 1e-9
                item, window = np.nonzero(latent @ passages >= NEAR)
                item, window = chosen[item], window + a
                # Most of the words must be the item's, in any order, before the order is looked at.
                at = np.minimum(start[window, None] + np.arange(size), len(words) - 1)
                common = (self.held[item[:, None], places[at]] & (at < end[window, None])).sum(1)
                likely = common >= LIKELY * np.minimum(self.length[item], size)
                for w, k in zip(window[likely], item[likely], strict=True):
                    text = int(np.searchsorted(offsets, start[w], "right")) - 1
                    own = words[offsets[text] : offsets[text + 1]]
                    self._check(int(k), own, int(start[w] - offsets[text]), int(end[w] - offsets[text]), found[text])
        return found

    def _check(self, k: int, words: np.ndarray, start: int, end: int, found: dict[int, float]) -> None:
        name, item, answer = self.items[k]
        if found.get(name, 0) >= 1:
            return
        margin = max(min(8, len(item)), len(item) - (end - start) // 2)
        near = words[max(0, start - margin) : end + margin]
        share = common_subsequence(item, near) / len(item)
        if share >= SURE or len(item) >= LOOSE_WORDS and share >= LIKELY and common_subsequence(answer, near) >= LIKELY * len(answer):
            found[name] = max(found.get(name, 0), share)


def benchmark_index(documents: DataFrame, benchmark: DataFrame, answer: Column | None = None) -> BenchmarkIndex:
    """An index of benchmark (item_id, text), held in memory: a benchmark is a stated query set.

    `answer` is the part of an item that a paraphrase must keep; by default its last sentence.
    """
    answer = F.regexp_extract("text", r"([^.!?]*+[.!?]?)\s*$", 1) if answer is None else answer
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text", answer.alias("answer")).distinct().collect()
    rows.sort(key=lambda r: (r.item_id, r.text))
    return BenchmarkIndex([r.item_id for r in rows], [r.text for r in rows], [r.answer for r in rows], latent_words(documents))


def leaks(index: BenchmarkIndex, text: Column | str = "text") -> Column:
    """The benchmark items that a text holds, as an array of item_id and overlap; a null text holds none."""

    @F.arrow_udf(LEAK)
    def search(texts: pa.Array) -> pa.Array:
        found = []
        for batch in texts_in_groups(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), 4 << 20):
            words, at = word_hashes(*text_bytes(batch.column("text")))
            found += [[{"item_id": i, "overlap": share} for i, share in sorted(held.items())] for held in index.leaks(words, at)]
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("overlap", pa.float64())])))

    return search(text)
