"""Byte-level BPE: text to token ids and back, with the ranks of a public vocabulary file.

Each match of the split pattern is encoded by itself. A segment tree over its byte positions
holds, for every live token, the rank of the pair it forms with its right neighbour; the root
is the lowest rank, the leftmost one on a tie. A merge changes the tree in three places, so a
match of n bytes takes n log n steps at most, however long it is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from wellspark.llm.words import texts_in_groups

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words and matches whose ids a task remembers.
REMEMBERED = 600_000
#: Bytes of the longest match that is encoded together with others; a power of two.
TOGETHER = 32
_NONE = 1 << 25
_MATCHES = regex.compile(SPLIT_PATTERN).findall
_WIDE_SPACE = regex.compile(r"\s (?!\S)").search


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}


def encode_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one match: always merge the pair of lowest rank, the leftmost first."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    after = list(range(1, n + 1))  # where the token that starts here ends
    before = list(range(-1, n - 1))
    tree = [_NONE] * (2 * width)
    get = ranks.get
    for k in range(n - 1):
        tree[width + k] = get(piece[k : k + 2], _NONE)
    for k in range(width - 1, 0, -1):
        left, right = tree[2 * k], tree[2 * k + 1]
        tree[k] = left if left <= right else right
    while (lowest := tree[1]) != _NONE:
        k = 1
        while k < width:
            k *= 2
            if tree[k] != lowest:
                k += 1
        start = k - width
        gone = after[start]
        end = after[start] = after[gone]
        changed = [(gone, _NONE), (start, get(piece[start : after[end]], _NONE) if end < n else _NONE)]
        if end < n:
            before[end] = start
        if (left := before[start]) >= 0:
            changed.append((left, get(piece[left:end], _NONE)))
        for at, rank in changed:
            k = width + at
            tree[k] = rank
            while k > 1:
                k //= 2
                left, right = tree[2 * k], tree[2 * k + 1]
                rank = left if left <= right else right
                if tree[k] == rank:
                    break
                tree[k] = rank
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class TextEncoder:
    """Encodes texts to ids as little-endian 32-bit numbers.

    Short matches that are not known yet are encoded together: their segment trees are the rows
    of one array, and every step merges one pair in each. What they give is remembered.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[str, bytes] = {}
        halves = {
            (ranks[token[:k]] << 20) + ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.pairs = pd.Index(np.fromiter(halves.keys(), np.int64, len(halves)))
        self.merged = np.append(np.fromiter(halves.values(), np.int32, len(halves)), np.int32(_NONE))
        self.of_byte = np.array([ranks[bytes([k])] for k in range(256)], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merged[self.pairs.get_indexer((left.astype(np.int64) << 20) + right)]  # -1, not found: the last

    def _together(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of matches of at most TOGETHER bytes."""
        n, width = len(pieces), TOGETHER if max(map(len, pieces)) > TOGETHER // 2 else TOGETHER // 2
        length = np.fromiter(map(len, pieces), np.int32, n)
        raw = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(n, width)
        token = self.of_byte[raw]
        alive = np.arange(width) < length[:, None]
        after = np.tile(np.arange(1, width + 1, dtype=np.int32), (n, 1))
        before = np.tile(np.arange(-1, width, dtype=np.int32), (n, 1))
        tree = np.full((n, 2 * width), _NONE * width, np.int32)  # rank * width + position: the least is the leftmost of its rank
        pair = alive[:, 1:]
        rank = np.full((n, width - 1), _NONE, np.int32)
        rank[pair] = self._rank(token[:, :-1][pair], token[:, 1:][pair])
        tree[:, width:-1] = rank * width + np.arange(width - 1, dtype=np.int32)
        for k in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1], out=tree[:, k])
        row = np.arange(n)
        while len(row := row[tree[row, 1] < _NONE]):
            rank, start = np.divmod(tree[row, 1], width)
            gone = after[row, start]
            end = after[row, gone]
            left = before[row, start]
            token[row, start], alive[row, gone], after[row, start], before[row, end] = rank, False, end, start
            right = np.where(end < length[row], self._rank(rank, token[row, end % width]), _NONE)
            joint = np.where(left >= 0, self._rank(token[row, left], rank), _NONE)
            tree[row, width + gone] = _NONE * width
            tree[row, width + start] = right * width + start
            has = left >= 0
            tree[row[has], width + left[has]] = joint[has] * width + left[has]
            at, node = np.tile(row, 3), width + np.concatenate([gone, start, np.where(has, left, start)])
            while node[0] > 1:
                node //= 2
                tree[at, node] = np.minimum(tree[at, 2 * node], tree[at, 2 * node + 1])
        ids = token[alive].astype("<u4").tobytes()
        ends = 4 * np.cumsum(alive.sum(1))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _learn(self, pieces: set[str]) -> None:
        """Encode matches that are not known yet."""
        short = []
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks or len(raw) > TOGETHER:
                self.known[piece] = np.array(encode_bytes(raw, self.ranks), "<u4").tobytes()
            else:
                short.append((piece, raw))
        short.sort(key=lambda x: len(x[1]))
        for k in range(0, len(short), 2000):
            pieces, raw = zip(*short[k : k + 2000], strict=True)
            self.known.update(zip(pieces, self._together(list(raw)), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts."""
        # A match never runs on over a space, unless white space stands on both sides of it. So
        # texts without that are cut at spaces first, and a word's matches are found only once.
        words = [
            _MATCHES(text) if "\0" in text or _WIDE_SPACE(text) else text.replace(" ", "\0 ").split("\0") for text in texts
        ]
        known = self.known
        new = set().union(*words).difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = set().union(*words)
        matches = {word: _MATCHES(word) for word in new}
        self._learn(set().union(*matches.values()).difference(known))
        for word, found in matches.items():
            if word not in known:
                known[word] = b"".join([known[x] for x in found])
        return [b"".join(map(known.__getitem__, text)) for text in words]


def encoded(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """doc_id, n_tokens and ids of batches with doc_id and text."""
    encoder = TextEncoder(ranks)
    for batch in texts_in_groups(batches, 2 << 20):
        ids = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
            ["doc_id", "n_tokens", "ids"],
        )


def decoded(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Batches with doc_id, n_tokens and ids, and the bytes that the ids spell as `decoded`."""
    spelled = {rank: token for token, rank in ranks.items()}
    for batch in texts_in_groups(batches, 4 << 20):
        texts = [
            b"".join(map(spelled.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
            for ids in batch.column("ids").to_pylist()
        ]
        columns = [batch.column(name) for name in ("doc_id", "n_tokens", "ids")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], ["doc_id", "n_tokens", "ids", "decoded"])


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, n_tokens and ids of every row of documents (doc_id, text).

    ids is a binary column of little-endian unsigned 32-bit numbers. There are no special
    tokens: their spelling in a text is ordinary text. A null or empty text has no ids. Repeated
    rows each return a row; other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: encoded(batches, ranks), f"doc_id {kind}, n_tokens long, ids binary"
    )


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows of tokens (doc_id, n_tokens, ids) with the bytes that the ids spell, as `decoded`.

    Null ids give no bytes; an id outside the vocabulary raises a KeyError.
    """
    tokens = tokens.select("doc_id", "n_tokens", "ids")
    return tokens.mapInArrow(
        lambda batches: decoded(batches, ranks),
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tokens.schema) + ", decoded binary",
    )
