"""Bin packing for the sequence lengths of one shard, using bin completion (Korf, 2002 and 2003).

The search fills one bin at a time, always starting with the largest remaining item. It tries the undominated
completions of that bin in order of increasing waste, and prunes a branch once it wastes too much space to beat the
incumbent, which is initialized with best-fit decreasing. The search stops at a proven optimum or when the step
budget is exhausted. In either case, every item is packed.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

Bin = tuple[int, ...]

DEFAULT_STEPS_PER_ITEM = 25


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, in descending order of size, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    for size in sorted(sizes, reverse=True):
        if feasible_mask := free_space_mask >> size:
            free_space = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << (free_space - size)
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total size plus the unavoidable waste next to large items."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carryover = 0
    for free_space in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= free_space:
            carryover += small_sizes.pop()
        waste = waste + max(free_space - carryover, 0)
        carryover = max(carryover - free_space, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _BranchAndBoundSearch:
    """Depth-first branch and bound. Sets of sizes and subset sums are stored as integer bitmasks."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int) -> None:
        self.best = best_fit_decreasing(sizes, capacity)
        self._floor = bin_count_lower_bound(sizes, capacity)
        self._capacity = capacity
        self._total = sum(sizes)
        self._steps = steps
        self._counts = Counter(sizes)
        self._left = sum(1 << size for size in self._counts)

    def run(self) -> list[Bin]:
        branches, bins = [self._completions(0)], []
        while branches and self._steps > 0 and len(self.best) > self._floor:
            del bins[len(branches) - 1 :]
            items, waste = next(branches[-1], (None, 0))
            if items is None:
                branches.pop()
            elif self._left:
                bins.append(items)
                branches.append(self._completions(waste))
            else:
                self.best = [*bins, items]
        return self.best

    def _allowed_waste(self) -> int:
        """Return the maximum waste of a packing that uses fewer bins than the incumbent."""
        return (len(self.best) - 1) * self._capacity - self._total

    def _add(self, size: int, count: int) -> None:
        self._counts[size] += count
        self._left = (
            self._left | 1 << size if self._counts[size] else self._left & ~(1 << size)
        )

    def _largest(self, max_size: int) -> int:
        """Return the largest remaining size that is at most ``max_size``, or -1 if there is none."""
        return (
            (self._left & ((2 << max_size) - 1)).bit_length() - 1
            if max_size > 0
            else -1
        )

    def _completions(self, waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield candidate bins containing the largest remaining item, each with the cumulative waste.

        A bin's items are removed from the remaining items while its branch is being explored.
        """
        largest = self._left.bit_length() - 1
        self._add(largest, -1)
        free_space = self._capacity - largest
        smallest = (self._left & -self._left).bit_length() - 1
        gaps = (
            range(free_space - smallest + 1)
            if 0 < smallest <= free_space
            else [free_space]
        )
        for gap in gaps:
            if waste + gap > self._allowed_waste() or self._steps <= 0:
                break
            for completion in self._fillings(free_space - gap, free_space, smallest):
                if waste + gap <= self._allowed_waste() and not self._is_dominated(
                    completion, gap
                ):
                    yield (largest, *completion), waste + gap
        self._add(largest, 1)

    def _fillings(self, total: int, max_size: int, min_size: int) -> Iterator[Bin]:
        """Yield every combination of items up to ``max_size`` that sums to ``total``, larger items first."""
        if not total:
            yield ()
            return
        size = self._largest(min(max_size, total))
        # At least total / size items are needed, and none is smaller than min_size.
        while size > 0 and -(-total // size) * min_size <= total and self._steps > 0:
            for count in range(min(self._counts[size], total // size), 0, -1):
                self._steps -= 1
                self._add(size, -count)
                for rest in self._fillings(total - count * size, size - 1, min_size):
                    yield (size,) * count + rest
                self._add(size, count)
            size = self._largest(min(size - 1, total - min_size))

    def _is_dominated(self, completion: Bin, gap: int) -> bool:
        """Check whether a remaining item fits the gap, or can replace a smaller item or a subset of no greater sum."""
        size_mask = subset_sum_mask = 0
        for size in completion:
            subset_sum_mask |= (subset_sum_mask | size_mask) << size
            size_mask |= 1 << size
        return bool(
            self._left
            & (
                _smear_bits(subset_sum_mask, gap + 1)
                | _smear_bits((size_mask | 1) << 1, gap)
            )
        )


def _smear_bits(bits: int, width: int) -> int:
    """Return the bitwise OR of ``bits`` shifted left by 0 to ``width - 1`` positions."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        bits |= bits << shift
        covered += shift
    return bits if width else 0


def pack_bins(
    sizes: Sequence[int], capacity: int, steps_per_item: int = DEFAULT_STEPS_PER_ITEM
) -> list[Bin]:
    """Pack ``sizes``, each from 1 to ``capacity``, into no more bins than best-fit decreasing would use."""
    if sizes and not 0 < min(sizes) <= max(sizes) <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    return _BranchAndBoundSearch(
        sizes, capacity, steps_per_item * max(len(sizes), 1_000)
    ).run()
