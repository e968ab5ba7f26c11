"""Word and shingle fingerprints of whole texts, computed in numpy for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Marks the bytes of ASCII white space.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Marks all ASCII bytes but letters and digits.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keys(n: int, seed: int) -> np.ndarray:
    """``n`` fixed random odd 64-bit numbers."""
    return mix((np.arange(n, dtype=np.uint64) + np.uint64(seed * 1_000_003 + 1)) * _GOLDEN) | np.uint64(1)


_BYTE_KEYS = keys(256, 1)
_PLACE_KEYS = keys(64, 2)


def chunks(texts: Iterable[str | None], most_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """Encoded texts in groups of about ``most_bytes``, so that temporary arrays stay small."""
    group, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if group and size + len(data) > most_bytes:
            yield group
            group, size = [], 0
        group.append(data)
        size += len(data)
    if group:
        yield group


def word_hashes(texts: list[bytes], breaks: np.ndarray = SPACE, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word of all texts in a row, and where each text's words begin.

    A-Z are lower-cased. Words are parted by the bytes that ``breaks`` marks, ASCII
    white space by default; of longer words, only the first ``most`` characters count. The
    second array has one more entry than there are texts.
    """
    data = _LOWER[np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)]
    space = breaks[data]
    ends = np.flatnonzero(space & ~np.concatenate(([True], space[:-1])))
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    text_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    bounds = np.searchsorted(starts, text_starts)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), bounds
    lengths = ends - starts
    if most:
        # Every byte but those of the form 10xxxxxx begins a character.
        begins = np.flatnonzero((data & 0xC0) != 0x80)
        beyond = np.minimum(np.searchsorted(begins, starts) + most, len(begins) - 1)
        lengths = np.minimum(lengths, begins[beyond] - starts)
        firsts = np.cumsum(lengths) - lengths
        inside = np.arange(lengths.sum()) + np.repeat(starts - firsts, lengths)
    else:
        inside = np.flatnonzero(~space)
    place = inside - np.repeat(starts, lengths)
    place_keys = _PLACE_KEYS if lengths.max() <= len(_PLACE_KEYS) else keys(int(lengths.max()), 2)
    sums = np.add.reduceat(_BYTE_KEYS[data[inside]] * place_keys[place], np.concatenate(([0], np.cumsum(lengths)[:-1])))
    return mix(sums + lengths.astype(np.uint64) * _GOLDEN), bounds


def shingle_sets(texts: list[bytes], width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, bounds = word_hashes(texts)
    weights = keys(width, 3)
    n = len(words)
    runs = np.zeros(max(0, n - width + 1), dtype=np.uint64)
    for i in range(width):
        runs += words[i : i + len(runs)] * weights[i]
    runs = mix(runs)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            yield mix((words[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, dtype=np.uint64)
