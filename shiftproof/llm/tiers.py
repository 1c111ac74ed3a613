"""Length-based packing of a bounded shard of documents into context windows of several sizes."""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

_LENGTH = attrgetter("length")
_ROOM = attrgetter("room")


class DocumentChunk(NamedTuple):
    """A span of `length` tokens in a document, beginning at token offset `start`."""

    length: int
    document: int
    start: int


class ContextWindow:
    """A training sequence of `size` tokens, with `room` tokens of remaining capacity."""

    def __init__(self, size: int):
        self.size = self.room = size
        self.pieces: list[DocumentChunk] = []

    def add(self, chunk: DocumentChunk) -> None:
        """Append a chunk to the window."""
        self.pieces.append(chunk)
        self.room -= chunk.length

    def pop(self) -> DocumentChunk:
        """Remove and return the last chunk."""
        self.room += self.pieces[-1].length
        return self.pieces.pop()

    def attention_cost(self) -> int:
        """Return the cost of attention within chunks: the sum of their squared lengths."""
        return sum(chunk.length**2 for chunk in self.pieces)


def pack_by_tier(lengths: Sequence[int], tiers: Sequence[int]) -> list[ContextWindow]:
    """Pack all documents into windows, splitting only those longer than the largest tier.

    `tiers` must be in ascending order. Each chunk is assigned to the smallest tier that fits it.
    Tiers are packed by best fit, largest first, and their remaining capacity is backfilled with
    the longest chunks from smaller tiers that still fit.
    """
    max_size = tiers[-1]
    pending = sorted(
        DocumentChunk(min(max_size, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, max_size)
    )
    windows = []
    for size, next_size in pairwise([*reversed(tiers), 0]):
        split_index = bisect_right(pending, next_size, key=_LENGTH)
        tier = _pack_best_fit_decreasing(pending[split_index:], size)
        pending = pending[:split_index]
        for window in tier:
            while num_candidates := bisect_right(pending, window.room, key=_LENGTH):
                window.add(pending.pop(num_candidates - 1))
        windows += tier
    return windows


def compact_windows(windows: list[ContextWindow]) -> list[ContextWindow]:
    """Split chunks from the emptiest windows to fill the others, until at most one is not full."""
    partial_windows = deque(
        sorted(filter(_ROOM, windows), key=lambda window: window.size - window.room)
    )
    while len(partial_windows) > 1:
        source = partial_windows[0]
        target = partial_windows[-1]
        length, document, start = source.pop()
        moved_tokens = min(length, target.room)
        target.add(DocumentChunk(moved_tokens, document, start))
        if moved_tokens < length:
            source.add(
                DocumentChunk(length - moved_tokens, document, start + moved_tokens)
            )
        if not target.room:
            partial_windows.pop()
        if not source.pieces:
            partial_windows.popleft()
    return [window for window in windows if window.pieces]


def schedule_balanced_steps(
    windows: list[ContextWindow], tiers: Sequence[int], num_ranks: int
) -> Iterator[list[tuple[int, ContextWindow]]]:
    """Yield training steps as lists of (device rank, window) pairs.

    A step holds windows of the same tier and similar cost. Each rank's token budget equals one
    window of the largest tier. Windows are assigned to ranks in zigzag order to avoid stragglers.
    """
    zigzag_ranks = [*range(num_ranks), *reversed(range(num_ranks))]
    for size in tiers:
        tier = [window for window in windows if window.size == size]
        tier.sort(key=ContextWindow.attention_cost, reverse=True)
        windows_per_step = num_ranks * (tiers[-1] // size)
        for start in range(0, len(tier), windows_per_step):
            step = enumerate(tier[start : start + windows_per_step])
            yield [(zigzag_ranks[i % len(zigzag_ranks)], window) for i, window in step]


def _pack_best_fit_decreasing(
    ascending_chunks: list[DocumentChunk], size: int
) -> list[ContextWindow]:
    """Place each chunk, longest first, in the fullest window with enough remaining capacity."""
    sorted_windows: list[ContextWindow] = []
    for chunk in reversed(ascending_chunks):
        best_index = bisect_left(sorted_windows, chunk.length, key=_ROOM)
        window = (
            sorted_windows.pop(best_index)
            if best_index < len(sorted_windows)
            else ContextWindow(size)
        )
        window.add(chunk)
        insort(sorted_windows, window, key=_ROOM)
    return sorted_windows
