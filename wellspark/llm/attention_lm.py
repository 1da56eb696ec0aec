"""Language-model scores: a causal self-attention model over subwords, with corpus-wide word counts.

The model is one attention head over subword ids, trained in numpy on all training texts: in every
round, tasks go on from the same weights with a part of their windows, and the executors average
what they learned; the rounds together cover all windows. It predicts the class of the next subword; classes are the commonest subwords and clusters of the
others, within which a subword has its own frequency. Long texts are cut into overlapping
windows, and every subword is scored once, in the window that shows it most context.

The model gives every next word a probability in two ways. A word of the training texts has its
class's probability here, divided among the words of that class by their counts. Any word at all,
known or not, can be spelled subword by subword up to where the next word starts. Both ways are
probability distributions, mixed by how often new words turn up, so the probabilities of all
texts add up to 1 at most.

Texts are encoded once, in bundles. The distinct words of every bundle are cut into fragments by
hash; each fragment counts its words and tells every bundle the counts of those that it has.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.byte_bpe import SPLIT_PATTERN
from wellspark.llm.storage import stored
from wellspark.llm.sums import summed
from wellspark.llm.words import joined_bytes, mix64, text_bytes, texts_in_groups, word_hashes

#: Rounds of training, and windows that a step learns from at a time.
ROUNDS, STEP_WINDOWS = 4, 512
#: Windows, and numbers of the model, computed at once: few enough to stay in the processor's cache.
BLOCK, PART = 32, 1 << 14
#: Bytes of text in a bundle, about.
BUNDLE = 4 << 20
WINDOW, STRIDE, WIDTH, CLASSES, OWN = 32, 24, 16, 128, 100
#: Common subwords whose company tells the classes of the others.
COMPANY = 64


def in_training(doc_id: Column) -> Column:
    """Whether a text is learned from: one in seven is held out by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 != 2, F.lit(True))


class Subwords:
    """The subword ids of lower-cased words; every text ends with the id `end`, counted as a word."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("subwords", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = len(ranks)
        self.starts = word_starts(ranks)

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """The ids of all texts end to end."""
        words, at = word_hashes(*text_bytes(texts))
        _, first, number = np.unique(words, return_index=True, return_inverse=True)
        spelled = b" ".join(text.encode() for text in texts.fill_null("").to_pylist()).translate(_LOWER).split()
        ids, length = self._of_words([spelled[k] for k in first.tolist()])
        # The end is one more word after the last of every text.
        ids, length = np.append(ids, self.end), np.append(length, 1)
        number = np.insert(number, at[1:], len(length) - 1)
        start, size = (np.cumsum(length) - length)[number], length[number]
        return ids[np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())]

    def _of_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ids = self.encoding.encode_to_numpy((b" " + b" ".join(words)).decode(), disallowed_special=()).astype(np.int64)
        first = np.flatnonzero(self.starts[ids])
        if len(first) == len(words):
            return ids, np.diff(first, append=len(ids))
        # Unusual white space at the edge of a word has drawn in the space between two words.
        each = [self.encoding.encode_ordinary(" " + word.decode()) for word in words]
        return np.concatenate(each), np.fromiter(map(len, each), np.int64, len(each))


_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def word_starts(ranks: dict[bytes, int]) -> np.ndarray:
    """For every subword, and the end after them, whether words start with it."""
    starts = np.zeros(len(ranks) + 1, bool)
    starts[[rank for token, rank in ranks.items() if token.startswith(b" ")] + [len(ranks)]] = True
    return starts


def _words(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start in ids, and the words' hashes."""
    first = np.flatnonzero(starts[ids])
    place = np.arange(len(ids)) - np.repeat(first, np.diff(first, append=len(ids)))
    return first, mix64(np.add.reduceat(mix64(ids.astype(np.uint64) << np.uint64(32) | place.astype(np.uint64)), first))


def encoded(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Bundles of documents (doc_id, text, training): their doc_ids, training flags and subword ids."""
    width = "<u2" if len(ranks) < 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, bundle = Subwords(ranks), TaskContext.get().partitionId() << 32
        for batch in texts_in_groups(batches, BUNDLE):
            if batch.num_rows:
                whole = pa.array([0, batch.num_rows], pa.int32())
                ids = subwords.of_texts(batch.column("text")).astype(width).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bundle]), *(pa.ListArray.from_arrays(whole, pa.concat_arrays([batch.column(c)])) for c in ("doc_id", "training")), pa.array([ids], pa.binary())],
                    ["bundle", "doc_ids", "training", "ids"],
                )
                bundle += 1

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", "training").mapInArrow(encode, f"bundle long, doc_ids array<{kind}>, training array<boolean>, ids binary")


def _bundles(batches: Iterator[pa.RecordBatch], vocabulary: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Of every bundle its ids, the texts' offsets in them, and whether the texts are in training."""
    for batch in batches:
        for packed, training in zip(batch.column("ids"), batch.column("training"), strict=True):
            ids = np.frombuffer(packed.as_buffer(), "<u2" if vocabulary <= 1 << 16 else "<u4").astype(np.int64)
            yield ids, np.append(0, np.flatnonzero(ids == vocabulary - 1) + 1), training.values.to_numpy(zero_copy_only=False)


def word_counts(bundles: DataFrame, starts: np.ndarray, fragments: int | None = None) -> DataFrame:
    """How often the words of each bundle occur in training.

    counts are 64-bit numbers end to end, for the bundle's distinct words of a fragment by rising
    hash; fragments are in hash order too. The rows without a bundle have the number of distinct
    and of all words of a fragment in training.
    """
    fragments = fragments or int(bundles.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (ids, at, training) in enumerate(_bundles([batch], len(starts))):
                first, words = _words(ids, starts)
                own, number = np.unique(words, return_inverse=True)
                times = np.bincount(number, np.repeat(training, np.diff(np.searchsorted(first, at))), len(own)).astype("<u4")
                fragment = (own >> np.uint64(40)).astype(np.int64) * fragments >> 24
                cuts = np.searchsorted(fragment, np.arange(fragments + 1))
                has = np.flatnonzero(np.diff(cuts))
                piece = lambda array: pa.array([array[cuts[f] : cuts[f + 1]].tobytes() for f in has], pa.binary())
                bundle = np.full(len(has), batch.column("bundle")[k].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(has), pa.array(bundle), piece(own), piece(times)], ["fragment", "bundle", "words", "times"])

    def count(fragment: pa.Table) -> pa.Table:
        words, number = np.unique(joined_bytes(fragment, "words").view(np.uint64), return_inverse=True)
        seen = np.bincount(number, joined_bytes(fragment, "times").view("<u4"), len(words)).astype("<i8")
        lengths = [len(w) // 8 for w in fragment.column("words").to_pylist()]
        counts = [part.tobytes() for part in np.split(seen[number], np.cumsum(lengths)[:-1])]
        none = [0] * len(counts)
        return pa.table({
            "bundle": pa.array([*fragment.column("bundle").to_pylist(), None], pa.int64()),
            "fragment": pa.array([*fragment.column("fragment").to_pylist(), None], pa.int64()),
            "counts": pa.array([*counts, None], pa.binary()),
            "n_distinct": pa.array([*none, np.count_nonzero(seen)], pa.int64()),
            "n_words": pa.array([*none, seen.sum()], pa.int64()),
        })

    pieces = bundles.select("bundle", "training", "ids").mapInArrow(cut, "fragment long, bundle long, words binary, times binary")
    return pieces.groupBy("fragment").applyInArrow(count, "bundle long, fragment long, counts binary, n_distinct long, n_words long")


def _total(arrays: Iterator[np.ndarray]) -> np.ndarray | None:
    total = None
    for array in arrays:
        total = array if total is None else total + array
    return total


class AttentionModel:
    """One causal attention head over the last subwords, predicting the class of the next."""

    def __init__(self, texts: list[np.ndarray] | Callable, starts: np.ndarray, steps: int = 100, seed: int = 1):
        """texts: subword ids, or a function that sums over partitions what its argument makes of an
        iterator of them; starts: for every subword, whether words start with it. The last is the end.
        steps: how many are made at least with each array of ids, going through few windows again.
        """
        over = texts if callable(texts) else lambda part: part(iter([np.concatenate(texts)]))
        random, vocabulary = np.random.default_rng(seed), len(starts)
        self.end = vocabulary - 1
        counts = over(lambda ids: _total(np.bincount(i, minlength=vocabulary) for i in ids)) + 0.05
        self.group = self._classes(over, counts, random)
        self.within = np.log(counts / np.bincount(self.group, counts, CLASSES)[self.group]).astype(np.float32)
        opening = np.bincount(self.group, counts * starts, CLASSES)
        self.words = np.log(opening + 1e-9)  # the number of words that start in a class
        self.opening = (opening / np.maximum(1e-9, np.bincount(self.group, counts, CLASSES))).astype(np.float32)
        shapes = {"token": (vocabulary, WIDTH), "place": (WINDOW, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH), "out": (WIDTH, CLASSES)}
        self.p = {name: (random.standard_normal(shape) * 0.2).astype(np.float32) for name, shape in shapes.items()}
        share = np.bincount(self.group, counts, CLASSES)
        self.p["bias"] = np.log(share / share.sum() + 1e-9).astype(np.float32)
        self._train(over, steps, seed)

    @staticmethod
    def _classes(over: Callable, counts: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """The commonest subwords alone, the rest clustered by the common ones beside them."""
        own = np.argsort(-counts, kind="stable")
        frequent = np.full(len(counts), COMPANY)
        frequent[own[:COMPANY]] = np.arange(min(COMPANY, len(own)))

        def company(ids: np.ndarray) -> np.ndarray:
            near, found = frequent[ids], 0
            for one, other in ((ids[1:], near[:-1]), (ids[:-1], near[1:])):
                common = other < COMPANY
                found = found + np.bincount(one[common] * COMPANY + other[common], minlength=len(counts) * COMPANY)
            return found.astype(np.float32)

        beside = over(lambda texts: _total(map(company, texts))).reshape(-1, COMPANY)
        rest = own[OWN:]
        seen = rest[counts[rest] > 1]
        shape = np.sqrt(beside[seen] / np.maximum(1, beside[seen].sum(1, keepdims=True)))
        centres = shape[random.choice(len(seen), CLASSES - OWN, replace=len(seen) < CLASSES - OWN)] if len(seen) else None
        group = np.full(len(counts), CLASSES - 1)
        for _ in range(12 if len(seen) else 0):
            nearest = np.argmax(shape @ centres.T, 1)
            for c in range(len(centres)):
                if (nearest == c).any():
                    mean = (shape[nearest == c] * counts[seen[nearest == c], None]).sum(0)
                    centres[c] = mean / (np.linalg.norm(mean) + 1e-9)
            group[seen] = OWN + nearest
        group[own[:OWN]] = np.arange(min(OWN, len(own)))
        return group

    def _attend(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of windows of ids: what the head computes up to the state after every subword, which comes last.

        Subwords look at each other with the weights `look`, whose sums are `seen`.
        """
        p, n = self.p, ids.shape[1]
        x = p["token"].take(ids, 0)
        x += p["place"][:n]
        q, k, v = np.split((_flat(x) @ np.hstack([p["q"] * np.float32(WIDTH**-0.5), p["k"], p["v"]])).reshape(*ids.shape, -1), 3, -1)
        look = _exp(q @ k.transpose(0, 2, 1), 40)
        look *= np.tri(n, dtype=np.float32)  # a subword sees itself and those before it
        seen = _sums(look)
        found = look @ v
        found /= seen
        return x, q, k, v, look, seen, found, found + x

    def _chances(self, hidden: np.ndarray) -> np.ndarray:
        """The chances of the classes after each state, times a number of its own."""
        chance = hidden @ self.p["out"]
        chance += self.p["bias"]
        return _exp(chance, 60)

    def _train(self, over: Callable, steps: int, seed: int) -> None:
        for turn in range(ROUNDS):

            def learned(texts: Iterator[np.ndarray], turn: int = turn) -> np.ndarray | None:
                own, seen = copy.copy(self), 0
                own.p = {name: a.copy() for name, a in self.p.items()}
                state = [{name: np.zeros_like(a) for name, a in self.p.items()} for _ in range(2)]
                random, step = np.random.default_rng(seed + turn), 0
                for ids in texts:
                    stream = np.concatenate([[self.end], ids, np.full(max(0, WINDOW - len(ids)), self.end)])
                    start = np.minimum(np.arange(0, len(ids), WINDOW), len(stream) - WINDOW - 1)[turn::ROUNDS]
                    seen += len(start)
                    made = -(-len(start) // STEP_WINDOWS)
                    for _ in range(max(1, steps // ROUNDS // made) if made else 0):
                        for chosen in np.array_split(random.permutation(start), made):
                            step += 1
                            own._step(stream[chosen[:, None] + np.arange(WINDOW + 1)], step, 0.02 * (1 - turn / ROUNDS), *state)
                return np.append(np.concatenate([a.ravel() for a in own.p.values()]) * np.float32(seen), seen) if seen else None

            total = over(learned)
            if total is not None:
                parts = np.split(total[:-1] / total[-1], np.cumsum([a.size for a in self.p.values()])[:-1])
                self.p = {name: part.reshape(a.shape).astype(np.float32) for (name, a), part in zip(self.p.items(), parts, strict=True)}

    def _step(self, window: np.ndarray, step: int, rate: float, mean: dict[str, np.ndarray], square: dict[str, np.ndarray]) -> None:
        # Both are kept as sums, 10 and 100 times the running means.
        rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, slopes in self._slopes(window[:, :-1], self.group[window[:, 1:]]).items():
            arrays = [a.reshape(-1) for a in (self.p[name], slopes, mean[name], square[name])]
            for k in range(0, slopes.size, PART):
                own, slope, m, s = (a[k : k + PART] for a in arrays)
                m *= 0.9
                m += slope
                slope *= slope
                s *= 0.99
                s += slope
                size = np.sqrt(s, out=slope)
                size += 1e-5
                np.divide(m, size, out=size)
                size *= rate
                own -= size

    def _slopes(self, ids: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean cross entropy."""
        total = {name: np.zeros_like(a) for name, a in self.p.items()}
        d_token = np.empty((*ids.shape, WIDTH), np.float32)
        for k in range(0, len(ids), BLOCK):
            d_token[k : k + BLOCK] = self._add_slopes(ids[k : k + BLOCK], target[k : k + BLOCK], target.size, total)
        total["place"] += d_token.sum(0)
        ids = ids.ravel().astype(np.min_scalar_type(self.end))  # short numbers are sorted faster
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        edge = np.append(0, np.flatnonzero(ids[1:] != ids[:-1]) + 1)
        total["token"][ids[edge]] = np.add.reduceat(_flat(d_token).take(order, 0), edge)
        return total

    def _add_slopes(self, ids: np.ndarray, target: np.ndarray, n: int, total: dict[str, np.ndarray]) -> np.ndarray:
        """Add the gradient of n times fewer targets' cross entropy; returns that of the subwords' vectors."""
        p = self.p
        x, q, k, v, look, seen, found, hidden = self._attend(ids)
        hidden = _flat(hidden)
        error = self._chances(hidden)
        sums = _sums(error)
        error.reshape(-1)[np.arange(target.size) * CLASSES + target.ravel()] -= sums[:, 0]
        sums *= n
        total["out"] += (hidden / sums).T @ error
        total["bias"] += (1 / sums[:, 0]) @ error
        d_hidden = error @ p["out"].T
        d_hidden /= sums
        d_hidden = d_hidden.reshape(x.shape)
        d_found = d_hidden / seen
        d_look = d_found @ v.transpose(0, 2, 1)
        d_look -= _sums(d_found * found)
        d_look *= look
        d_all = np.concatenate([d_look @ k, d_look.transpose(0, 2, 1) @ q, look.transpose(0, 2, 1) @ d_found], -1)
        d_all[..., :WIDTH] *= np.float32(WIDTH**-0.5)
        d_all = _flat(d_all)
        for name, slope in zip("qkv", np.split(_flat(x).T @ d_all, 3, 1), strict=True):
            total[name] += slope
        return d_hidden + (d_all @ np.hstack([p["q"], p["k"], p["v"]]).T).reshape(x.shape)

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of every subword, given those before it in its text, the natural log probabilities of its class and of a word's start."""
        found, opens = np.zeros(len(ids), np.float32), np.zeros(len(ids), np.float32)
        length = np.diff(offsets)
        windows = np.maximum(1, -(-(length - WINDOW) // STRIDE) + 1)
        text = np.repeat(np.arange(len(length)), windows)
        turn = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        start, last = offsets[text] + turn * STRIDE, offsets[text + 1]
        before = np.append(self.end, ids[:-1])
        before[offsets[:-1]] = self.end
        target = self.group[ids]
        told = np.stack([np.ones(CLASSES, np.float32), self.opening], 1)
        for k in range(0, len(start), BLOCK):
            at = start[k : k + BLOCK, None] + np.arange(WINDOW)
            # Later windows only score what the one before did not reach.
            new = (at < last[k : k + BLOCK, None]) & ((turn[k : k + BLOCK, None] == 0) | (np.arange(WINDOW) >= WINDOW - STRIDE))
            hidden = self._attend(before.take(at, mode="clip"))[-1]
            at = at[new]
            chance = self._chances(hidden[new])
            total, opening = (chance @ told).T
            found[at] = chance.reshape(-1)[np.arange(len(at)) * CLASSES + target[at]] / total
            opens[at] = opening / total
        return np.log(found), np.log(opens)

    def words_score(self, ids: np.ndarray, offsets: np.ndarray, first: np.ndarray, counts: np.ndarray, new: float) -> np.ndarray:
        """The natural log probability of every word; `first`: where words start in ids, counts: theirs
        in training, new: the share of new words."""
        classes, opens = (a.astype(np.float64) for a in self.score(ids, offsets))
        group = self.group[ids[first]]
        with np.errstate(divide="ignore"):
            known = classes[first] + np.log(self.opening[group]) - opens[first] + np.log(counts) - self.words[group]
        spelled = np.add.reduceat(classes + self.within[ids], first) - opens[first]
        spelled[:-1] += np.where(ids[first[:-1]] == self.end, 0, opens[first[1:]])  # a word ends where the next starts
        return np.logaddexp(known + np.log1p(-new), spelled + np.log(new))


def _sums(a: np.ndarray) -> np.ndarray:
    """The sums over the last axis, kept as an axis."""
    return (_flat(a) @ np.ones(a.shape[-1], a.dtype)).reshape(*a.shape[:-1], 1)


def _flat(a: np.ndarray) -> np.ndarray:
    return a.reshape(-1, a.shape[-1])


def _exp(a: np.ndarray, most: float) -> np.ndarray:
    """e to the power of a, in place; powers beyond `most` count as that."""
    if not -most <= a.min() <= a.max() <= most:
        np.clip(a, -most, most, out=a)
    return np.exp(a, out=a)


def scored(documents: DataFrame, ranks: dict[bytes, int], training: Column | None = None) -> DataFrame:
    """The scores of every row of documents (doc_id, text), learned from its rows where `training`.

    held_out; n_tokens: words and one end; n_known: those seen in training; train_tokens: all
    words in training; base_score: log10 probability by word counts with one added to each; score:
    the model's. A null or empty text is an end alone. Repeated rows each return a row. Without
    any training text both scores are the base one.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), (in_training(F.col("doc_id")) if training is None else training).alias("training"))
    kind, starts = documents.schema["doc_id"].dataType.simpleString(), word_starts(ranks)
    bundles = stored(encoded(documents, ranks), "subwords")
    counted = stored(word_counts(bundles, starts), "words")
    total = counted.where("bundle is null").agg(F.sum("n_words"), F.sum("n_distinct")).first()
    words, distinct = (total[0] or 0, total[1] or 0)

    def over(part: Callable) -> np.ndarray | None:
        def learned_from(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for ids, at, training in _bundles(batches, len(starts)):
                if training.any():
                    yield ids[np.repeat(training, np.diff(at))]

        return summed(bundles.select("training", "ids"), lambda batches: part(learned_from(batches)))

    model = AttentionModel(over, starts) if words else None

    def score(bundle: pa.Table, told: pa.Table) -> pa.Table:
        ids, at, training = next(_bundles(bundle.to_batches(), len(starts)))
        first, hashes = _words(ids, starts)
        counts = joined_bytes(told.sort_by("fragment"), "counts").view("<i8")
        counts = counts[np.unique(hashes, return_inverse=True)[1]]
        usual = np.log(counts + 1) - np.log(words + distinct + 1)
        value = model.words_score(ids, at, first, counts, distinct / (words + distinct)) if model else usual
        texts = np.searchsorted(first, at)
        sums = lambda values: np.add.reduceat(values, texts[:-1])
        return pa.table({
            "doc_id": bundle.column("doc_ids").combine_chunks().flatten(), "held_out": ~training, "n_tokens": np.diff(texts),
            "n_known": sums((counts > 0).astype(np.int64)), "train_tokens": np.full(len(training), words, np.int64),
            "base_score": sums(usual) / np.log(10), "score": sums(value) / np.log(10),
        })

    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    told = counted.where("bundle is not null").select("bundle", "fragment", "counts")
    return bundles.groupBy("bundle").cogroup(told.groupBy("bundle")).applyInArrow(score, schema)
