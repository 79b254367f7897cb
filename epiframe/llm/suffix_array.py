"""Suffix arrays by induced sorting, in numpy.

Suffixes are smaller or larger than their right neighbour; the leftmost of each
run of smaller ones are sorted first, and their order induces all others in two
passes over the buckets of first characters. Each pass moves whole bucket parts
at once, so its steps grow with the alphabet and the longest run, not the text.
"""

from __future__ import annotations

import numpy as np


def _deal(values: np.ndarray, letters: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Values grouped by letter in their given order, with their place in the group."""
    order = np.argsort(letters, kind="stable")
    letters = letters[order]
    counts = np.bincount(letters, minlength=size)
    place = np.arange(len(letters)) - (np.cumsum(counts) - counts)[letters]
    return values[order], letters, place, counts


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, size: int) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    ends = np.cumsum(np.bincount(text, minlength=size))
    heads = np.concatenate(([0], ends[:-1]))
    array = np.full(len(text), -1, dtype=np.int64)
    values, letters, place, counts = _deal(leftmost, text[leftmost], size)
    array[ends[letters] - counts[letters] + place] = values

    front = heads.copy()

    def push_larger(batch: np.ndarray) -> None:
        before = batch[batch > 0] - 1
        before = before[~smaller[before]]
        if len(before):
            values, letters, place, counts = _deal(before, text[before], size)
            array[front[letters] + place] = values
            front[:] += counts

    for letter in range(size):
        done = heads[letter]
        while done < front[letter]:
            batch, done = array[done : front[letter]], front[letter]
            push_larger(batch)
        push_larger(array[ends[letter] - counts[letter] : ends[letter]])

    back = ends.copy()

    def push_smaller(batch: np.ndarray) -> None:
        before = batch[batch > 0] - 1
        before = before[smaller[before]]
        if len(before):
            values, letters, place, counts = _deal(before, text[before], size)
            array[back[letters] - 1 - place] = values
            back[:] -= counts

    for letter in range(size - 1, -1, -1):
        done = ends[letter]
        while done > back[letter]:
            batch, done = array[back[letter] : done][::-1], back[letter]
            push_smaller(batch)
        push_smaller(array[heads[letter] : front[letter]][::-1])
    array[0] = len(text) - 1
    return array


def _order_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of the shortened text in order, told apart on ``depth`` names at least.

    Its alphabet is as large as the text, which rules buckets out; ranks of
    one, two, four... names are sorted instead.
    """
    rank, reach = names.astype(np.int64), 1
    while True:
        order = np.argsort(rank, kind="stable")
        ordered = rank[order]
        fresh = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if reach >= depth or fresh[-1] == len(names) - 1:
            return order
        rank = np.empty_like(fresh)
        rank[order] = fresh
        after = np.zeros_like(rank)
        after[:-reach] = rank[reach:] + 1
        rank, reach = rank * (len(names) + 1) + after, 2 * reach


def suffix_array(text: np.ndarray, size: int, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order of their first ``depth`` letters at least.

    Letters are below ``size``; the last one must be 0 and occur nowhere else.
    """
    count = len(text)
    if count == 1:
        return np.zeros(1, dtype=np.int64)
    step = np.sign(np.diff(text.astype(np.int64)))
    settled = np.where(step != 0, np.arange(count - 1), count - 2)
    settled = np.minimum.accumulate(settled[::-1])[::-1]
    smaller = np.append(step[settled] > 0, True)
    is_leftmost = np.concatenate(([False], smaller[1:] & ~smaller[:-1]))
    leftmost = np.flatnonzero(is_leftmost)

    ordered = _induce(text, smaller, leftmost, size)
    ordered = ordered[is_leftmost[ordered]]
    # Neighbours in this order get the same name if they agree up to the next leftmost suffix.
    lengths = np.zeros(count, dtype=np.int64)
    lengths[leftmost] = np.append(np.diff(leftmost), 0)
    a, b = ordered[:-1], ordered[1:]
    same = lengths[a] == lengths[b]
    open_, offset = np.flatnonzero(same), 0
    while len(open_):
        equal = text[a[open_] + offset] == text[b[open_] + offset]
        same[open_[~equal]] = False
        open_ = open_[equal & (lengths[a[open_]] > offset)]
        offset += 1
    names = np.zeros(count, dtype=np.int64)
    names[ordered] = np.concatenate(([0], np.cumsum(~same)))
    if not same.any():
        return _induce(text, smaller, ordered, size)
    return _induce(text, smaller, leftmost[_order_names(names[leftmost], depth)], size)


def common_prefixes(text: np.ndarray, array: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix in ``array`` the letters it shares with the one before it, up to ``limit``."""
    shared = np.zeros(len(array), dtype=np.int64)
    padded = np.append(text, np.zeros(limit, dtype=text.dtype))
    live = np.arange(1, len(array))
    for offset in range(limit):
        live = live[padded[array[live] + offset] == padded[array[live - 1] + offset]]
        if not len(live):
            break
        shared[live] = offset + 1
    return shared
