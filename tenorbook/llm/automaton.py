"""Word-level suffix automaton (Blumer et al., 1985) for matching fixed-length word windows (n-grams)."""

from __future__ import annotations

import marshal
import zlib
from collections.abc import Sequence

import numpy as np

Span = tuple[int, int]

# Sentinel between passages. It is never a valid word, so matches cannot cross passage boundaries.
_SEPARATOR = b""


def _get_covered_spans(is_window_end: np.ndarray, window: int) -> list[Span]:
    """Return the word span covered by the windows in each run of consecutive end positions."""
    boundaries = np.flatnonzero(
        np.diff(is_window_end[window - 1 :], prepend=False, append=False)
    ).tolist()
    return [
        (start, end + window - 1)
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


class SuffixAutomaton:
    """Accepts any contiguous word sequence in the indexed passages, using at most two states per indexed word."""

    def __init__(self, window: int, serialised: bytes | None = None) -> None:
        states = (
            marshal.loads(zlib.decompress(serialised))
            if serialised
            else ([{}], [-1], [0])
        )
        self._edges, self._links, self._lengths = states
        self._window, self._last = window, 0

    def pack(self) -> bytes:
        """Serialise and compress the states so that the automaton can be restored for matching."""
        return zlib.compress(
            marshal.dumps((self._edges, self._links, self._lengths)), 1
        )

    def matching_statistics(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the length of the longest match ending at each word."""
        edges = self._edges
        links = self._links
        lengths = self._lengths
        state, match_length, statistics = 0, 0, []
        for word in words:
            while state and word not in edges[state]:
                state = links[state]
                match_length = lengths[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            statistics.append(match_length)
        return np.array(statistics)

    def matches(self, words: Sequence[bytes]) -> list[Span]:
        """Return the spans of ``words`` covered by indexed windows."""
        return _get_covered_spans(
            self.matching_statistics(words) >= self._window, self._window
        )

    def learn(self, words: Sequence[bytes]) -> list[Span]:
        """Index all windows of ``words`` and return the spans of those already seen, including earlier in ``words``.

        Only spans with unseen windows are added, so duplicates and near duplicates use very little memory.
        """
        is_seen = self.matching_statistics(words) >= self._window
        for start, end in _get_covered_spans(~is_seen, self._window):
            repeat_lengths = np.array(
                self._extend([_SEPARATOR, *words[start:end]])[self._window :]
            )
            is_seen[start + self._window - 1 : end] = repeat_lengths >= self._window
        return _get_covered_spans(is_seen, self._window)

    def _extend(self, words: Sequence[bytes]) -> list[int]:
        """Append ``words`` and return the length of the longest previously seen suffix ending at each one."""
        edges = self._edges
        links = self._links
        lengths = self._lengths
        last, repeat_lengths = self._last, []
        for word in words:
            state, last = last, len(edges)
            edges.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = links[state]
            if state >= 0:
                target = links[last] = edges[state][word]
                if lengths[target] > lengths[state] + 1:
                    clone = len(edges)
                    edges.append(edges[target].copy())
                    links.append(links[target])
                    lengths.append(lengths[state] + 1)
                    links[target] = links[last] = clone
                    while state >= 0 and edges[state][word] == target:
                        edges[state][word] = clone
                        state = links[state]
            repeat_lengths.append(lengths[links[last]])
        self._last = last
        return repeat_lengths
