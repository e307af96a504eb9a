"""A suffix automaton over word hashes for finding passages that occur at least twice."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from io import BytesIO
from itertools import chain

import numpy as np


def build_automaton(passages: Iterable[tuple[np.ndarray, int]]) -> bytes:
    """Build a suffix automaton from ``(words, occurrences)`` passages (Blumer et al., 1985).

    Returns serialized flat arrays, about 40 bytes per word, that can be searched directly.
    """
    edges: list[dict[int, int]] = [{}]
    link, length, count = [-1], [0], [0]

    def add_state(out_edges: dict[int, int], suffix_link: int, max_length: int) -> int:
        edges.append(out_edges)
        link.append(suffix_link)
        length.append(max_length)
        count.append(0)
        return len(link) - 1

    def follow_edge(state: int, word: int) -> int:
        """Follow an edge, cloning its target first if it also represents longer strings."""
        target = edges[state][word]
        if length[target] == length[state] + 1:
            return target
        link[target] = clone = add_state(
            edges[target].copy(), link[target], length[state] + 1
        )
        while state >= 0 and edges[state][word] == target:
            edges[state][word] = clone
            state = link[state]
        return clone

    for words, occurrences in passages:
        last = 0
        for word in words.tolist():
            if word in edges[last]:
                last = follow_edge(last, word)
            else:
                state, last = last, add_state({}, 0, length[last] + 1)
                while state >= 0 and word not in edges[state]:
                    edges[state][word] = last
                    state = link[state]
                if state >= 0:
                    link[last] = follow_edge(state, word)
            count[last] += occurrences
    return _serialize_automaton(
        edges, np.array(link), np.array(length), np.array(count)
    )


class SuffixAutomaton:
    """Matches texts against an automaton serialized by ``build_automaton``."""

    def __init__(self, serialized: bytes) -> None:
        arrays = np.load(BytesIO(serialized))
        self._alphabet, *tables = (arrays[name] for name in arrays.files)
        self._tables = list(map(memoryview, tables))

    def matching_statistics(self, words: np.ndarray) -> Iterator[int]:
        """Yield the length of the longest repeated reference passage ending at each word."""
        edge_offsets, labels, targets, link, length, repeated_length = self._tables
        ranks = self._alphabet.searchsorted(words)
        is_known = self._alphabet.searchsorted(words, "right") > ranks
        state = match_length = 0
        for word in np.where(is_known, ranks, -1).tolist():
            while True:
                end = edge_offsets[state + 1]
                edge = bisect_left(labels, word, edge_offsets[state], end)
                if edge < end and labels[edge] == word:
                    state = targets[edge]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            yield min(match_length, repeated_length[state])

    def repeated_spans(
        self, words: np.ndarray, min_words: int
    ) -> list[tuple[int, int]]:
        """Return the merged word ranges covered by matches of at least ``min_words`` words."""
        lengths = np.fromiter(self.matching_statistics(words), np.int64, len(words))
        is_maximal = np.diff(lengths, append=0) <= 0
        ends = np.flatnonzero(is_maximal & (lengths >= min_words)) + 1
        spans: list[tuple[int, int]] = []
        for start, end in zip(
            (ends - lengths[ends - 1]).tolist(), ends.tolist(), strict=True
        ):
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, end))
        return spans


def _serialize_automaton(
    edges: list[dict[int, int]], link: np.ndarray, length: np.ndarray, count: np.ndarray
) -> bytes:
    degrees = np.fromiter(map(len, edges), np.int64, len(edges))
    words = np.fromiter(chain.from_iterable(edges), np.uint64)
    alphabet, labels = np.unique(words, return_inverse=True)
    targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int32)
    order = np.argsort(
        np.repeat(np.arange(len(edges)), degrees) * len(alphabet) + labels
    )
    # Each incoming suffix link adds an occurrence, and a link's target always has at least two.
    is_repeated = count + np.bincount(link[1:], minlength=len(link)) > 1
    buffer = BytesIO()
    np.savez(
        buffer,
        alphabet=alphabet,
        first=np.append(0, degrees.cumsum()).astype(np.int32),
        labels=labels[order].astype(np.int32),
        targets=targets[order],
        link=link.astype(np.int32),
        length=length.astype(np.int32),
        repeated=np.where(is_repeated, length, length[np.maximum(link, 0)]).astype(
            np.int32
        ),
    )
    return buffer.getvalue()
