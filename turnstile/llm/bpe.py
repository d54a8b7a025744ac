"""Byte-level BPE encoding and decoding of whole texts.

A text is split into pre-tokens, and the bytes of each pre-token are merged
pair by pair, lowest merge rank first.  Each worker merges all pre-tokens it
has not met before together: they lie end to end in one linked list whose
links stop at pre-token borders.  A queue keeps, for every merge rank, the
list positions where a pair of that rank begins; bitmaps find the lowest rank
that has any.  A merge leaves the entries of the pairs that it broke in the
queue; they are skipped when their turn comes.  The work per rank is a few
array operations, so a pre-token of a million characters costs no more per
character than a short one.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How texts are split into pre-tokens, as published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A worker forgets the pre-tokens it has encoded once it remembers more than this many.
REMEMBERED = 100_000

#: Bytes of text taken on at once: with the above, what bounds a worker's memory.
BYTES_AT_ONCE = 2_500_000

NO_RANK = np.iinfo(np.int32).max


class Vocabulary:
    """Tokens by rank, with the rank of every pair of tokens whose bytes join into a token."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        keys, joined = [], []
        # Ranks whose token can go on to join at a lower rank than its own: such merges are done one by one.
        self.restless = np.zeros(self.size, bool)
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left * (self.size + 1) + right)
                    joined.append(rank)
                    if rank < left:
                        self.restless[left] = True
                    if rank < right:
                        self.restless[right] = True
        order = np.argsort(np.array(keys, np.int64))
        self.pair_keys = np.array(keys, np.int64)[order]
        self.pair_ranks = np.array(joined, np.int32)[order]

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's joined bytes, ``NO_RANK`` where they are no token."""
        keys = left.astype(np.int64) * (self.size + 1) + right
        at = np.searchsorted(self.pair_keys, keys)
        at[at == len(self.pair_keys)] = 0
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)


class RankQueue:
    """List positions waiting by merge rank; ``pop`` takes all of the lowest rank.

    Ranks are grouped in windows.  One bitmap marks the windows that hold
    positions, another the ranks of the open window; positions for other
    windows are sorted in only when the open one has run out.
    """

    WINDOW_BITS = 9

    def __init__(self):
        self.windows = 0
        self.waiting: dict[int, list] = {}
        self.new: list = []
        self.open = -1
        self.marked = 0
        self.buckets: dict[int, list] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        window = ranks >> self.WINDOW_BITS
        here = window == self.open
        if here.any():
            self._into_buckets(ranks[here], positions[here])
            away = ~here
            ranks, positions, window = ranks[away], positions[away], window[away]
        if len(ranks):
            self.new.append((ranks, positions))
            if self.open > window.min():
                self._close()

    def pop(self) -> tuple[int, np.ndarray] | None:
        if not self.marked and not self._open_next():
            return None
        lowest = self.marked & -self.marked
        self.marked ^= lowest
        rank = (self.open << self.WINDOW_BITS) + lowest.bit_length() - 1
        found = self.buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.concatenate(found)

    def _into_buckets(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        first = self.open << self.WINDOW_BITS
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ranks)], strict=True):
            rank = int(ranks[start])
            self.buckets.setdefault(rank, []).append(positions[start:end])
            self.marked |= 1 << (rank - first)

    def _close(self) -> None:
        """Put the open window back: a lower one has to go first."""
        for rank, found in self.buckets.items():
            positions = np.concatenate(found)
            self.new.append((np.full(len(positions), rank, np.int32), positions))
        self.buckets, self.marked, self.open = {}, 0, -1

    def _open_next(self) -> bool:
        if self.new:
            ranks, positions = (np.concatenate(part) for part in zip(*self.new, strict=True))
            self.new = []
            order = np.argsort(ranks >> self.WINDOW_BITS, kind="stable")
            ranks, positions = ranks[order], positions[order]
            window = ranks >> self.WINDOW_BITS
            cuts = (np.flatnonzero(window[1:] != window[:-1]) + 1).tolist()
            for start, end in zip([0, *cuts], [*cuts, len(ranks)], strict=True):
                self.waiting.setdefault(int(window[start]), []).append((ranks[start:end], positions[start:end]))
                self.windows |= 1 << int(window[start])
        if not self.windows:
            return False
        lowest = self.windows & -self.windows
        self.windows ^= lowest
        self.open = lowest.bit_length() - 1
        for ranks, positions in self.waiting.pop(self.open):
            self._into_buckets(ranks, positions)
        return True


def merge_all(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces end to end, and how many each piece has."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    data = np.frombuffer(b"".join(pieces), np.uint8)
    end = len(data)  # one position past the list stands for "no neighbour"
    token = np.append(vocabulary.of_byte[data], vocabulary.size).astype(np.int32)
    piece = np.repeat(np.arange(len(pieces)), lengths)
    following = np.arange(1, end + 2)
    before = np.arange(-1, end)
    borders = np.cumsum(lengths)[lengths > 0]
    following[borders - 1] = end
    before[borders - lengths[lengths > 0]] = end
    following[end] = before[end] = end
    alive = np.ones(end + 1, bool)
    alive[end] = False

    table = vocabulary.pair_rank(*(x.ravel() for x in np.meshgrid(vocabulary.of_byte, vocabulary.of_byte, indexing="ij")))
    rank_at = np.full(end + 1, NO_RANK, np.int32)
    inner = np.flatnonzero(following[:end] != end)
    rank_at[inner] = table[data[inner].astype(np.int64) * 256 + data[inner + 1]]
    queue = RankQueue()
    inner = inner[rank_at[inner] != NO_RANK]
    queue.push(rank_at[inner], inner)

    def one_by_one(at: np.ndarray, waiting: np.ndarray, rank: int) -> np.ndarray:
        """``at``, but only the leftmost merge of pieces where a merge makes a pair of lower rank, which goes first."""
        left = before[at]
        beside_merge = np.append(False, left[1:] == following[at[:-1]])
        joined = np.full(len(at), rank)
        lower = (vocabulary.pair_rank(joined, token[following[following[at]]]) < rank) | (
            vocabulary.pair_rank(np.where(beside_merge, rank, token[left]), joined) < rank
        )
        if not lower.any():
            return at
        careful = np.unique(piece[at[lower]])
        first = np.append(True, piece[at[1:]] != piece[at[:-1]])
        at = at[first | ~np.isin(piece[at], careful)]
        later = waiting[np.isin(piece[waiting], careful) & ~np.isin(waiting, at)]
        queue.push(np.full(len(later), rank, np.int32), later)
        return at

    while (lowest := queue.pop()) is not None:
        rank, at = lowest
        at = at[rank_at[at] == rank]
        if not len(at):
            continue
        if len(at) > 1:
            waiting = at = np.unique(at)
            # Of pairs that overlap in a row, every other one merges, from the left.
            overlaps = np.append(False, at[1:] == following[at[:-1]])
            if overlaps.any():
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(overlaps, 0, place))) % 2 == 0]
            if vocabulary.restless[rank]:
                at = one_by_one(at, waiting, rank)
        taken = following[at]
        after = following[taken]
        token[at] = rank
        alive[taken] = False
        rank_at[taken] = NO_RANK
        following[at] = after
        before[after] = at
        left = before[at]
        changed = np.concatenate((at, left))
        ranks = vocabulary.pair_rank(token[changed], token[np.concatenate((after, at))])
        rank_at[changed] = ranks
        rank_at[end] = NO_RANK
        open_pairs = (ranks != NO_RANK) & (changed != end)
        queue.push(ranks[open_pairs], changed[open_pairs])
    kept = alive[:end]
    return token[:end][kept], np.bincount(piece[kept], minlength=len(pieces))


class Encoder:
    """Encodes texts, remembering the ids of the pre-tokens it has met."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.number = defaultdict(count().__next__)
        self.ids = np.zeros(0, np.uint32)
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)

    def _learn(self) -> None:
        known = len(self.start)
        if len(self.number) == known:
            return
        pieces = [text.encode("utf-8", "replace") for text in list(self.number)[known:]]
        whole = [self.vocabulary.ranks.get(piece) for piece in pieces]
        ids, length = merge_all([b"" if w is not None else p for p, w in zip(pieces, whole, strict=True)], self.vocabulary)
        single = np.flatnonzero([w is not None for w in whole])
        at = np.cumsum(length) - length
        ids = np.insert(ids, at[single], [w for w in whole if w is not None])
        length[single] = 1
        self.start = np.concatenate((self.start, len(self.ids) + np.cumsum(length) - length))
        self.length = np.concatenate((self.length, length))
        self.ids = np.concatenate((self.ids, ids.astype(np.uint32)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for NULL and empty texts."""
        if len(self.number) > REMEMBERED:
            self._forget()
        numbers = [np.frombuffer(array("I", map(self.number.__getitem__, self.split(t or ""))), np.uint32) for t in texts]
        self._learn()
        out = []
        for own in numbers:
            length = self.length[own]
            skipped = self.start[own] - (np.cumsum(length) - length)
            out.append(self.ids[np.repeat(skipped, length) + np.arange(length.sum())].astype("<u4").tobytes())
        return out


def _in_parts(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in order, as lists of at most ``BYTES_AT_ONCE`` bytes or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        taken = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, taken + BYTES_AT_ONCE, "right")))
        yield texts.slice(start, end - start).to_pylist()
        start = end


def read_ranks(path: str) -> bytes:
    """The content of a rank file (base64 token and rank on each line)."""
    with open(path, "rb") as f:
        return f.read()


def _per_worker(rank_file, make: Callable):
    """``make(vocabulary)``, built once in each Python worker and kept between its tasks."""
    key = (make, rank_file.value[:64], len(rank_file.value))
    if key not in _MADE:
        _MADE.clear() if len(_MADE) > 4 else None
        _MADE[key] = make(Vocabulary(rank_file.value))
    return _MADE[key]


_MADE: dict = {}


def encoder(spark: SparkSession, rank_file: bytes) -> Callable[[Column], Column]:
    """A function of a text column giving its token ids, packed as little-endian unsigned 32-bit integers.

    Ids equal those of encoding each pre-token by lowest rank first, without
    special tokens.  NULL and empty texts give an empty value.  The rank file
    is broadcast: it has the size of the vocabulary, whatever the corpus.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = _per_worker(shared, Encoder)
        for batch in texts:
            for part in _in_parts(batch):
                yield pa.array(own.encode(part), pa.binary())

    return encode


def round_trip(spark: SparkSession, rank_file: bytes) -> Callable[[Column], Column]:
    """A function of a text column giving a struct of its packed ``ids`` and the bytes they decode to (``decoded``).

    It equals ``encoder`` followed by ``decoder``, with one Python worker for
    a task instead of two.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("ids binary, decoded binary")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = _per_worker(shared, Encoder)
        for batch in texts:
            for part in _in_parts(batch):
                ids = own.encode(part)
                decoded = [decoded_bytes(i, own.vocabulary.tokens) for i in ids]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return both


def decoded_bytes(ids: bytes | None, tokens: list[bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def decoder(spark: SparkSession, rank_file: bytes) -> Callable[[Column], Column]:
    """The inverse: a function of a column of packed ids giving the bytes they stand for; NULL gives no bytes."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decode(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _per_worker(shared, _tokens)
        for batch in packed:
            yield pa.array([decoded_bytes(ids.as_py(), tokens) for ids in batch], pa.binary())

    return decode


def _tokens(vocabulary: Vocabulary) -> list[bytes]:
    return vocabulary.tokens
