"""Order of many strings of one length, by deep-shallow sorting.

A multikey quicksort orders the strings by their first ``SHALLOW`` bytes, eight at a time,
and leaves those that are alone in their group. Groups that still tie share a long
beginning and are likely copies, so each is ordered like a blind trie: all its strings are
compared once with one of them, and where and how a string departs from it gives its
branch. Only strings on one branch are compared again.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 32
#: Strings compared at a time, which bounds the memory.
BLOCK = 1 << 17


def _ties(keys: np.ndarray) -> np.ndarray:
    """Where sorted ``keys`` equal the key before or after."""
    same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
    return same[1:] | same[:-1]


def _regroup(group: np.ndarray, at: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the members ``at`` by group and ``key``, and name each new group by the rank
    of its first member. Groups are named so that all their ranks follow."""
    order = np.lexsort((key, group[at]))
    at, key = at[order], key[order]
    old, place = group[at], np.arange(len(at))
    begins = np.append(True, old[1:] != old[:-1])
    first = begins | np.append(True, key[1:] != key[:-1])
    group[at] = old + np.maximum.accumulate(place * first) - np.maximum.accumulate(place * begins)
    return at, group[at]


def _branches(data: np.ndarray, own: np.ndarray, leader: np.ndarray, length: int) -> np.ndarray:
    """Place of each string among all that are compared with its leader; 0 if equal."""
    found = np.zeros(len(own), np.int64)
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    for low in range(0, len(own), BLOCK):
        part = slice(low, low + BLOCK)
        a, b = strings[own[part]], strings[leader[part]]
        depth = (a != b).argmax(axis=1)
        rows = np.arange(len(a))
        x, y = a[rows, depth].astype(np.int64), b[rows, depth].astype(np.int64)
        found[part] = np.where(x > y, (length - depth) * 256 + x, np.where(x < y, (depth - length) * 256 + x, 0))
    return found


def ranks(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For the strings of ``length`` bytes at ``starts`` in ``data``: how many of them are
    smaller. Equal strings have equal ranks."""
    group = np.zeros(len(starts), np.int64)
    at = np.arange(len(starts))
    words = np.ndarray((max(len(data) - 7, 0),), ">u8", np.ascontiguousarray(data), strides=(1,))
    for depth in range(0, min(SHALLOW, length - 7), 8):
        if not len(at):
            return group
        at, named = _regroup(group, at, words[starts[at] + depth].astype(np.uint64))
        at = at[_ties(named)]
    settled = np.zeros(len(starts), bool)
    while len(at):
        named = group[at]
        first = np.append(True, named[1:] != named[:-1])
        leader = at[np.maximum.accumulate(np.arange(len(at)) * first)]
        branch = _branches(data, starts[at], starts[leader], length)
        settled[at[branch == 0]] = True
        at, named = _regroup(group, at, branch)
        at = at[_ties(named) & ~settled[at]]
    return group
