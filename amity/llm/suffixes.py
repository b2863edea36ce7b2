"""Suffix sorting with a difference cover, on numpy arrays.

The suffixes at places 1 and 2 modulo 3 are sampled.  Their leading triples are
sorted and named, the string of names is sorted by the same method, and the
remaining suffixes are merged in by comparing one or two characters and a rank.
"""

from __future__ import annotations

import numpy as np


def _names(keys: np.ndarray) -> np.ndarray:
    """1, 2, ... for each different key, in order."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    names = np.empty(len(keys), np.int64)
    names[order] = np.cumsum(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])[:len(keys)])
    return names


def _joined(first: np.ndarray, second: np.ndarray, room: int = 1) -> np.ndarray:
    """One number for each pair of numbers, in the order of the pairs.

    The numbers are renamed if they would not leave ``room`` for a further factor of that size.
    """
    width = int(second.max(initial=0)) + 1
    if (int(first.max(initial=0)) + 1) * width * room < 2**63:
        return first * width + second
    return _names(_names(first) * width + second)


def suffix_order(text: np.ndarray, prefix: int, covered: int = 1) -> np.ndarray:
    """Start places of all suffixes of ``text`` (positive int64 numbers), sorted by ``prefix`` characters or more.

    ``covered`` is how many characters one number stands for; once names cover
    the prefix, suffixes that still tie may stay in any order.
    """
    length = len(text)
    padded = np.concatenate([text, np.zeros(3 + -length % 3, np.int64)])
    rest = np.arange(0, length, 3)
    # One place past the end keeps the last name of the first half below any other.
    first, second = np.arange(1, length + 1, 3), np.arange(2, length + 1, 3)
    sample = np.concatenate([first, second])
    if len(sample) == 0:
        return rest
    pairs = _joined(padded[sample], padded[sample + 1], int(text.max()) + 1)
    names = _names(_joined(pairs, padded[sample + 2]))
    if 3 * covered < prefix and names.max() < len(names):
        order = suffix_order(names, prefix, 3 * covered)
        names = _ranks(names, order, -(-prefix // (3 * covered)))
    rank = np.zeros(len(padded) + 1, np.int64)
    rank[sample] = names
    ranks = len(sample)

    by_one = lambda at: padded[at] * (ranks + 1) + rank[at + 1]
    pair = np.zeros(len(padded), np.int64)
    pair[:length + 1] = _joined(padded[:length + 1], padded[1:length + 2], ranks + 1)
    by_two = lambda at: pair[at] * (ranks + 1) + rank[at + 2]
    rest = rest[np.argsort(by_one(rest))]
    sample = sample[sample < length]
    sample = sample[np.argsort(rank[sample])]
    ones, twos = sample[sample % 3 == 1], sample[sample % 3 == 2]
    before = np.searchsorted(by_one(ones), by_one(rest)) + np.searchsorted(by_two(twos), by_two(rest))
    order = np.empty(length, np.int64)
    # Suffixes that tie in the prefix may compare differently by one and by two characters.
    places = np.maximum.accumulate(before) + np.arange(len(rest))
    order[places] = rest
    others = np.ones(length, bool)
    others[places] = False
    order[others] = sample
    return order


def _ranks(names: np.ndarray, order: np.ndarray, prefix: int) -> np.ndarray:
    """Rank of each suffix of ``names``; suffixes that agree in ``prefix`` names share one."""
    new = ~same_prefix(names, order, prefix)
    ranks = np.empty(len(names), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[True], new]))
    return ranks


def same_prefix(text: np.ndarray, order: np.ndarray, prefix: int) -> np.ndarray:
    """Whether each suffix in ``order`` but the first starts with the same ``prefix`` characters as the one before."""
    bits = max(1, int(text.max(initial=0)).bit_length())
    # As many characters as fit into one number are compared at a time.
    width = min(prefix, max(1, 63 // bits))
    padded = np.concatenate([text, np.zeros(prefix + width, np.int64)])
    count = len(text) + prefix
    packed = np.zeros(count, np.int64)
    for step in range(width):
        packed = packed << bits | padded[step:step + count]
    alike = np.arange(len(order) - 1)
    for step in [*range(0, prefix - width, width), prefix - width]:
        alike = alike[packed[order[alike] + step] == packed[order[alike + 1] + step]]
    same = np.zeros(max(0, len(order) - 1), bool)
    same[alike] = True
    return same
