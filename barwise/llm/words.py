"""Words of UTF-8 text. One pass maps every separator byte to a space, and ``split`` does the rest at memory speed."""

from __future__ import annotations

import hashlib

import numpy as np

UPPER = bytes(range(65, 91))
LOWER = UPPER.lower()

#: Lower-cases A-Z and keeps digits, letters and everything outside ASCII.
ALNUM = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-case words of letters, digits and characters outside ASCII."""
    return text.translate(ALNUM).split()


def space_words(text: bytes) -> list[bytes]:
    """Words between white space (space and the characters 9 to 13), unchanged."""
    return text.split()


class WordHashes(dict):
    """64-bit hash of each word, computed once per distinct word; starts anew when it grows too large."""

    LIMIT = 300_000

    def __missing__(self, word: bytes) -> int:
        value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@np.errstate(over="ignore")
def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words; none if there are fewer words."""
    if len(words) < size:
        return words[:0]
    # Runs of 1, 2, 4, ... words are hashed from their halves, and the runs asked for from two that overlap or meet.
    run, length = words, 1
    while length * 2 <= size:
        run, length = mixed(run[:-length] * np.uint64(0x9E3779B97F4A7C15) + run[length:] + np.uint64(length)), length * 2
    if length < size:
        shift = size - length
        run = mixed(run[:-shift] * np.uint64(0x9E3779B97F4A7C15) + run[shift:] + np.uint64(size))
    return run


class Distinct(dict):
    """Row numbers by distinct word. ``new`` lists the words met since the caller last cleared it."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = row = len(self)
        return row

    def rows(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))
