"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
    pile_tops, backpointers = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        backpointers[pile + 1 : pile + 2] = [(pair, backpointers[pile])]
    reversed_pairs, node = [], backpointers[-1]
    while node:
        pair, node = node
        reversed_pairs.append(pair)
    return reversed_pairs[::-1]


def _find_anchors(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs for the longest common subsequence of words that occur exactly once on each side.

    If there are no such words, fall back to a matching first or last word, then to the least frequent shared word.
    """
    left_counts = Counter(left)
    right_counts = Counter(right)
    right_positions = {
        word: pos
        for pos, word in enumerate(right)
        if right_counts[word] == left_counts[word] == 1
    }
    if right_positions:
        return longest_increasing_subsequence(
            [
                (pos, right_positions[word])
                for pos, word in enumerate(left)
                if word in right_positions
            ]
        )
    if left[0] == right[0]:
        return [(0, 0)]
    if left[-1] == right[-1]:
        return [(len(left) - 1, len(right) - 1)]
    rarest = min(
        (word for word in left if word in right_counts),
        key=lambda w: left_counts[w] + right_counts[w],
        default=None,
    )
    return [] if rarest is None else [(left.index(rarest), right.index(rarest))]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of aligned words, in increasing order on both sides.

    Gaps between anchors are aligned the same way, since a word that repeats in the full sequence may be unique within
    a gap. Equal words adjacent to an existing match are matched greedily.
    """
    pairs, gaps = [], [(0, len(left), 0, len(right))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while 0 < a < a_end and b < b_end and left[a] == right[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while (
            a < a_end < len(left) and b < b_end and left[a_end - 1] == right[b_end - 1]
        ):
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        if (
            a < a_end
            and b < b_end
            and (relative_anchors := _find_anchors(left[a:a_end], right[b:b_end]))
        ):
            anchors = [(a + i, b + j) for i, j in relative_anchors]
            boundaries = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in zip(boundaries, boundaries[1:])
            ]
            pairs += anchors
    return sorted(pairs)
