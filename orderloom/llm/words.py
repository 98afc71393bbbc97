"""Finding and hashing the words of Arrow string columns, a column at a time.

Texts are scanned as UTF-8 bytes with numpy. Every byte of a non-ASCII character is a word
byte, so the words found are exactly those a character pattern would find, at a fraction of
the cost of a regular expression per text.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
LONG_WORD = 256


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = np.asarray(x, dtype=np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def draws(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)
    with np.errstate(over="ignore"):
        return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_WINDOW = draws(64, seed=7)


@dataclass(frozen=True)
class Alphabet:
    """A table that gives 1 for each byte that belongs to words, and one with the byte each
    byte is compared as."""

    word: bytes
    alike: bytes


# ASCII letters compare without case.
_LOWER = bytes(range(256)).lower()


def _alphabet(separators, alike: bytes = _LOWER) -> Alphabet:
    return Alphabet(bytes(b not in separators for b in range(256)), alike)


# Letters, digits and everything outside ASCII; any other ASCII character separates words.
ALNUM = _alphabet([b for b in range(128) if not chr(b).isalnum()])
# Everything between white space.
SPACED = _alphabet([0x20, *range(0x09, 0x0E)])
# The same, with upper and lower case told apart.
SPACED_EXACT = _alphabet([0x20, *range(0x09, 0x0E)], bytes(range(256)))


@dataclass
class Words:
    """The words of a block of texts: word ``i`` is ``data[start[i]:stop[i]]`` with hash
    ``hash[i]``; text ``t`` holds words ``bounds[t]`` up to ``bounds[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def text(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last`` in lower case, joined by spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in
                         zip(self.start[first:last + 1], self.stop[first:last + 1])).lower()


def blocks(column: pa.Array, limit: int = BLOCK_BYTES):
    """Cut a string column into row ranges of about ``limit`` bytes; a longer text stands alone."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        yield first, min(last, len(column))
        first = last


def find_words(column: pa.Array, alphabet: Alphabet = ALNUM) -> Words:
    """Words of every text of ``column``; a null text has none."""
    raw = column.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(raw.buffers()[1], dtype=np.int64)[raw.offset:raw.offset + len(raw) + 1]
    size = int(ends[-1] - ends[0]) if len(raw) else 0
    if not size:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, np.uint8), none, none, none.astype(np.uint64), np.zeros(len(raw) + 1, np.int64))
    data = np.frombuffer(raw.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]]
    cuts = ends - ends[0]
    word = np.frombuffer(data.tobytes().translate(alphabet.word), dtype=bool)
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    heads = cuts[:-1][cuts[:-1] < size]
    opens[heads] = word[heads]
    tails = cuts[1:][cuts[1:] > 0] - 1
    closes[tails] = word[tails]
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, stop, _hash(data, start, stop, alphabet.alike), np.searchsorted(start, cuts))


def _hash(data, start, stop, alike) -> np.ndarray:
    """Word hashes from eight bytes at a time; rare giant words are digested one by one."""
    folded = data.tobytes().translate(alike) + bytes(8)
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=folded, strides=(1,))
    size = stop - start
    out = size.astype(np.uint64)
    todo, done = np.flatnonzero(size <= LONG_WORD), 0
    with np.errstate(over="ignore"):
        while len(todo):
            part = eights[start[todo] + done] & _KEEP[np.minimum(size[todo] - done, 8)]
            mixed = (out[todo] ^ part) * np.uint64(0x9E3779B97F4A7C15)
            out[todo] = mixed ^ (mixed >> np.uint64(32))
            done += 8
            todo = todo[size[todo] > done]
    for i in np.flatnonzero(size > LONG_WORD):
        out[i] = int.from_bytes(blake2b(folded[start[i]:stop[i]], digest_size=8).digest(), "little")
    return mix(out)


def window_hash(hashes: np.ndarray, last: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words that end at each position of ``last``."""
    total = np.zeros(len(last), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for back in range(width):
            total += hashes[last - back] * _WINDOW[back]
    return mix(total + np.uint64(width))


def window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values; none if there are fewer."""
    n = len(values)
    if n < width:
        return values[:0]
    rows = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    rows[:n] = values
    rows = rows.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n - width + 1], before[width - 1:n])


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, the text each belongs to and the bytes in its words.
    A text with fewer words, but not none, has one run of all its words."""
    counts, first = words.counts(), words.bounds[:-1]
    runs = np.maximum(counts - width + 1, 0)
    owner = np.repeat(np.arange(len(counts)), runs)
    skipped = np.repeat(np.cumsum(runs) - runs, runs)
    last = np.repeat(first, runs) + np.arange(len(owner)) - skipped + width - 1
    before = np.concatenate([[0], np.cumsum(words.stop - words.start)])
    hashes = [window_hash(words.hash, last, width)]
    owners, sizes = [owner], [before[last + 1] - before[last + 1 - width]]
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        end = first[short] + n
        hashes.append(window_hash(words.hash, end - 1, n))
        owners.append(short)
        sizes.append(before[end] - before[end - n])
    hashes, owners, sizes = np.concatenate(hashes), np.concatenate(owners), np.concatenate(sizes)
    order = np.argsort(owners, kind="stable")
    return hashes[order], owners[order], sizes[order]
