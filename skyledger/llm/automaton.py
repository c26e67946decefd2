"""Substring dedup of words: suffix automata of reference shards.

Passages that may repeat are dealt to shards of bounded size. Each shard gets a
suffix automaton, and its passages are streamed past it: where the matching
statistics show a run of the given length that occurs elsewhere too, its words
go, in every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.blocks import text_blocks
from skyledger.llm.groups import sorted_groups
from skyledger.llm.repeats import Windows, keyed, removed_elements, repeated_places, with_places
from skyledger.sources.tables import table_path

SHARD_ROWS = 1000


class SuffixAutomaton:
    """All runs of words of several passages. State 0 is the empty run; ``times``
    counts where each state's runs end."""

    def __init__(self, passages: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.times = [-1], [0], [0]
        for passage in passages:
            last = 0
            for word in passage:
                last = self._append(last, word)
                self.times[last] += 1
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.times[self.link[state]] += self.times[state]

    def _state(self, length: int, steps: dict[bytes, int], link: int) -> int:
        self.next.append(steps), self.length.append(length), self.link.append(link), self.times.append(0)
        return len(self.next) - 1

    def _split(self, start: int, word: bytes, target: int) -> int:
        """The state for the longest run ending in ``word`` from ``start``."""
        if self.length[target] == self.length[start] + 1:
            return target
        copy = self._state(self.length[start] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while start >= 0 and self.next[start].get(word) == target:
            self.next[start][word] = copy
            start = self.link[start]
        return copy

    def _append(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        state = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word, self.next[last][word])
        return state

    def repeated(self, passage: list[bytes], size: int) -> list[int]:
        """Starts of the runs of ``size`` words that occur more than once."""
        state, matched, found = 0, 0, []
        for end, word in enumerate(passage, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while self.length[self.link[state]] >= size:
                state = self.link[state]
                matched = self.length[state]
            if matched >= size and self.times[state] > 1:
                found.append(end - size)
        return found


def remove_repeated_passages(documents: DataFrame, size: int = 35) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and ``kept`` of each document.

    Words are runs without ASCII white space. Every word in a run of ``size``
    words that also starts anywhere else in the corpus goes; runs are judged on
    the input. ``kept`` has the other words, joined by single spaces. Null texts
    have no words. Rows of equal doc_id and text are one document, which does not
    repeat itself; each of them gets its result. Other rows, also without doc_id,
    are documents of their own. Other columns are left out.
    """
    windows = Windows(size, min(8, size), words=True, keep_first=False, most_in_task=400)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, "gram"):
            cuts = rows["starts"][np.flatnonzero(np.diff(rows["starts"] // SHARD_ROWS, prepend=-1))].tolist()
            for lo, hi in zip(cuts, [*cuts[1:], len(rows["at"])]):
                passages = [text.split() for text in rows["text"][lo:hi]]
                automaton = SuffixAutomaton(passages)
                hits = [(i, start) for i, passage in enumerate(passages, lo) for start in automaton.repeated(passage, size)]
                if hits:
                    row, start = np.array(hits).T
                    yield pa.RecordBatch.from_pydict({"doc": pa.array(rows["doc"][row]), "version": pa.array(rows["version"][row]), "at": pa.array(rows["at"][row] + start, pa.int32()), "n": pa.array(np.ones(len(row)), pa.int32())})

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column("text")):
                starts, ends, at, codes = windows.elements(data, offsets)
                gone = removed_elements(windows, codes, at, batch.column("places").slice(lo, hi - lo))
                total = np.concatenate([[0], np.cumsum(gone)])
                whole, left = data.tobytes(), np.flatnonzero(~gone)
                words = [whole[a:b] for a, b in zip(starts[left].tolist(), ends[left].tolist())]
                cuts = np.searchsorted(left, at).tolist()
                kept = [b" ".join(words[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(lo, hi - lo), "n_words": pa.array(np.diff(at), pa.int64()), "n_removed": pa.array(np.diff(total[at]), pa.int64()),
                    "kept_sha256": pa.array([sha256(x).hexdigest() for x in kept]), "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                })

    documents = keyed(documents)
    places = repeated_places(documents, windows, compare)
    return with_places(documents, places, ["at", "n"]).mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 repeated words."""
    return remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents"))).drop("kept")
