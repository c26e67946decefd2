"""Subword vocabularies, and tries of text chunks with the pieces that end at
each of their prefixes."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd

from skyledger.llm.blocks import BYTE_CODES, RangeHashes, range_hashes

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_BYTES = 1 << 20


@dataclass
class Vocabulary:
    """Pieces as byte strings. ``raw`` has the id of each single byte, which
    spells characters that are no piece, at the log-probability ``raw_score``."""

    spellings: list[bytes]
    scores: np.ndarray
    raw: np.ndarray
    raw_score: float

    def __post_init__(self) -> None:
        """Index every ending of a piece by its hash; ``tail_ids`` is -1 for
        endings that are no piece themselves."""
        ids = {p: i for i, p in enumerate(self.spellings) if not np.isnan(self.scores[i])}
        tails = sorted({p[i:] for p in ids for i in range(len(p))})
        ends = np.cumsum([0, *map(len, tails)])
        data = np.frombuffer(b"".join(tails), np.uint8)
        self.tails = pd.Index(range_hashes(BYTE_CODES[data], ends[:-1], ends[1:]))
        self.tail_ids = np.array([ids.get(t, -1) for t in tails], dtype=np.int64)

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are endings of a piece, and the piece each one is, or -1."""
        at = self.tails.get_indexer(hashes)
        return at >= 0, np.where(at >= 0, self.tail_ids[at], -1)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file with byte fallback.

    Merge-based models rank pieces instead of giving probabilities; a piece of
    rank r then weighs 1 / (r + 3), the usual law of word frequencies. Without
    a path, the file is looked up in the folder named by TOKENIZER_DIR.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    spellings, raw, ranked = [b""] * model.get_piece_size(), np.zeros(256, np.int64), []
    for i in range(len(spellings)):
        if model.is_byte(i):
            spellings[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
            raw[spellings[i][0]] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            spellings[i] = model.id_to_piece(i).replace("▁", " ").encode()
            ranked.append(i)
    scores = np.full(len(spellings), np.nan)
    weights = 1 / (np.arange(len(ranked)) + 3.0)
    scores[ranked] = np.log(weights / weights.sum())
    return Vocabulary(spellings, scores, raw, float(np.nanmin(scores)) - 10)


def distinct_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts where a run of spaces begins, which no piece crosses.

    Returns start and end of one chunk per spelling, the spelling of each chunk
    in order, and the texts' offsets into the chunks.
    """
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    space = data == 32
    edge[1:-1] |= space[1:] & ~space[:-1]
    starts = np.flatnonzero(edge[:-1])
    ends = np.append(starts[1:], len(data))
    _, first, which = np.unique(range_hashes(BYTE_CODES[data], starts, ends), return_index=True, return_inverse=True)
    return starts[first], ends[first], which, np.searchsorted(starts, offsets)


@dataclass
class PieceTrie:
    """Distinct prefixes of chunks as nodes in order of length; 0 is the root.

    Edge e says that piece ``ids[e]`` leads from node ``back[e]`` to ``into[e]``;
    edges are in order of ``into``. ``levels`` has the first edge of each prefix
    length, ``terminal`` the node of each whole chunk.
    """

    nodes: int
    into: np.ndarray
    back: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    levels: np.ndarray
    terminal: np.ndarray

    def steps(self):
        """For each prefix length: its edges, where each node's edges begin
        among them, and those nodes."""
        for lo, hi in zip(self.levels[:-1], self.levels[1:]):
            if lo < hi:
                into = self.into[lo:hi]
                first = np.flatnonzero(np.append(True, into[1:] != into[:-1]))
                yield slice(lo, hi), first, into[first]


def piece_trie(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> PieceTrie:
    """Put chunks into a trie and find the pieces that end at each node once for
    all chunks that share it."""
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    begin = np.repeat(starts, sizes)
    byte = data[begin + place]
    hashes = RangeHashes(BYTE_CODES[data])
    _, seen, node_at = np.unique(hashes(begin, begin + place + 1), return_index=True, return_inverse=True)
    order = np.argsort(place[seen], kind="stable")
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(1, len(order) + 1)
    node_at, seen = rank[node_at], seen[order]

    lead = np.flatnonzero((byte & 0xC0) != 0x80)
    widths = np.diff(np.append(lead, len(byte)))
    chars = begin[lead] + place[lead]
    lone = np.repeat(vocabulary.lookup(hashes(chars, chars + widths))[1] < 0, widths)[seen]

    before = lambda at, length: np.where(place[at] >= length, node_at[at - length], 0)
    at = seen[lone]
    found = [(node_at[at], before(at, 1), vocabulary.raw[byte[at]], np.full(len(at), vocabulary.raw_score))]
    at, length = seen, 1
    while len(at):
        end = begin[at] + place[at] + 1
        tail, ids = vocabulary.lookup(hashes(end - length, end))
        piece = at[ids >= 0]
        found.append((node_at[piece], before(piece, length), ids[ids >= 0], vocabulary.scores[ids[ids >= 0]]))
        length += 1
        at = at[tail & (place[at] + 1 >= length)]
    into, back, ids, scores = map(np.concatenate, zip(*found))
    order = np.argsort(into, kind="stable")
    into = into[order]
    depth_ends = np.cumsum(np.bincount(place[seen])) if len(seen) else np.zeros(0, np.int64)
    levels = np.concatenate([[0], np.searchsorted(into, depth_ends, "right")])
    return PieceTrie(len(seen) + 1, into, back[order], ids[order], scores[order], levels, node_at[first + sizes - 1] if len(sizes) else first)
