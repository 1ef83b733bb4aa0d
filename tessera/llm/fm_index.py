"""Compressed FM-index that tells how much of a streamed text it holds, place by place."""

from __future__ import annotations

import numpy as np

from tessera.llm.wavelet import WaveletMatrix

#: Places of a text that are searched one after the other; stretches of this size are searched together.
STRETCH = 32


def _ranked(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The rank of each pair among all pairs."""
    return np.unique(first * (int(second.max(initial=0)) + 1) + second, return_inverse=True)[1]


def _shifted(ranks: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate((ranks[by:], np.zeros(min(by, len(ranks)), ranks.dtype)))


class FMIndex:
    """Finds the longest matches of a text, up to ``length`` symbols, by backward search.

    The symbol 0 parts the indexed texts and matches nothing.  Suffixes are sorted
    by their first ``length`` symbols, which is all that such matches can see.  Of
    the suffixes only the Burrows-Wheeler transform is kept, as bit planes of a
    wavelet matrix with a count for every 64 bits, and how many symbols each
    shares with the one before.  ``labels`` holds a number for each symbol;
    ``least`` the smallest one for each different match of full length.
    """

    def __init__(self, symbols: np.ndarray, labels: np.ndarray, length: int):
        self.length, self.size = length, len(symbols) + 1
        self.alphabet, text = np.unique(np.append(symbols, symbols.dtype.type(0)), return_inverse=True)
        order, width = text, 1
        while width < length:
            step = min(width, length - width)
            order, width = _ranked(order, _shifted(order, step)), width + step
        suffixes = np.argsort(order, kind="stable")
        self.common = self._shared(text, suffixes)
        self.ends: dict[int, np.ndarray] = {}
        self.least = np.minimum.reduceat(np.append(labels, labels.max(initial=0))[suffixes], self._groups(length)[:-1])
        matrix = WaveletMatrix.of(text[suffixes - 1].astype(np.uint32), max(len(self.alphabet) - 1, 1).bit_length())
        self.zeros = matrix.zeros
        self.planes = [np.append(p, np.zeros(16 - len(p) % 8, np.uint8)).view(">u8").astype(np.uint64) for p in matrix.planes]
        self.counts = [np.cumsum(np.bitwise_count(p), dtype=np.int32) - np.bitwise_count(p) for p in self.planes]
        codes = np.arange(len(self.alphabet))
        self.starts = np.searchsorted(np.sort(text), codes) - self._descend(codes, np.zeros(len(codes), np.int64))

    def _shared(self, text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """How many symbols, up to ``length``, each sorted suffix shares with the one before."""
        shared, text = np.zeros(self.size, np.uint8), np.append(text, np.zeros(self.length, text.dtype))
        equal = np.arange(1, self.size)
        for i in range(self.length):
            equal = equal[text[suffixes[equal] + i] == text[suffixes[equal - 1] + i]]
            shared[equal] += 1
        return shared

    def _groups(self, length: int) -> np.ndarray:
        """The first row of each group of suffixes that share ``length`` symbols, and the number of rows."""
        if length not in self.ends:
            self.ends[length] = np.append(np.flatnonzero(self.common < length) if length else 0, self.size)
        return self.ends[length]

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Follow each symbol's bits from a place down to the order after the last plane."""
        for level, (plane, counts, zeros) in enumerate(zip(self.planes, self.counts, self.zeros)):
            near, rest = places >> 6, (places & 63).astype(np.uint64)
            ones = counts[near] + np.bitwise_count(plane[near] >> np.uint64(1) >> (np.uint64(63) - rest))
            places = np.where(symbols >> (len(self.planes) - 1 - level) & 1, zeros + ones, places - ones)
        return places

    def _shortened(self, ranges: np.ndarray, matched: np.ndarray) -> np.ndarray:
        """The ranges of suffixes that share their first ``matched`` symbols with those in the given ranges."""
        wider = np.empty_like(ranges)
        for length in np.unique(matched):
            these, groups = matched == length, self._groups(length)
            group = np.searchsorted(groups, ranges[0, these], "right")
            wider[:, these] = groups[group - 1], groups[group]
        return wider

    def statistics(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each place of ``text``: how many symbols from there on, up to ``length``, stand in the index too,
        and for matches of full length their smallest label.

        The text is read backwards, in many stretches at once that overlap by a
        match.  A match grows by the symbol before it; it loses its last symbol
        if it is of full length, and more of them if it cannot grow otherwise.
        """
        codes = np.searchsorted(self.alphabet, text).clip(max=len(self.alphabet) - 1)
        codes[self.alphabet[codes] != text] = 0
        starts = np.arange(0, len(text), STRETCH)
        codes = np.append(codes, np.zeros(STRETCH + self.length, codes.dtype))
        lengths, rows = np.zeros((2, len(starts), STRETCH), np.int64)
        matched, ranges = np.zeros(len(starts), np.int64), np.array([[0], [self.size]]).repeat(len(starts), 1)
        for place in reversed(range(STRETCH + self.length - 1)):
            symbols = codes[starts + place]
            kept = np.where(symbols == 0, 0, np.minimum(matched, self.length - 1))
            cut = np.flatnonzero(kept < matched)
            ranges[:, cut], matched = self._shortened(ranges[:, cut], kept[cut]), kept
            growing = np.flatnonzero(symbols)
            while len(growing):
                wanted = symbols[growing]
                grown = self.starts[wanted] + self._descend(wanted, ranges[:, growing])
                found = grown[0] < grown[1]
                ranges[:, growing[found]] = grown[:, found]
                matched[growing[found]] += 1
                growing = growing[~found]
                matched[growing] -= 1
                ranges[:, growing] = self._shortened(ranges[:, growing], matched[growing])
            if place < STRETCH:
                lengths[:, place], rows[:, place] = matched, ranges[0]
        groups = np.searchsorted(self._groups(self.length), rows.ravel()[: len(text)], "right") - 1
        return lengths.ravel()[: len(text)], self.least[groups]
