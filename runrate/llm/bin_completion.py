"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", 2002).

Items are represented only by size, so the search skips permutations of equal-sized items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

Bin = tuple[int, ...]


def best_fit(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack by best-fit decreasing: put each item, largest first, in the fullest bin it fits."""
    bins: list[list[int]] = []
    free_spaces: list[int] = []
    bins_by_free_space = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        index = bisect_left(free_spaces, size)
        if index == len(free_spaces):
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            free_space = free_spaces[index]
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        target_bin.append(size)
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(target_bin)
    return list(map(tuple, bins))


class BinCompletion:
    """Branch-and-bound search over complete bins, each containing the largest remaining item.

    The best-fit packing is the initial incumbent. The incumbent bounds the total waste of any
    better solution, and branches that exceed the bound are pruned. The search is exact unless it
    exhausts its ``steps`` budget; it then returns the incumbent, so every item is always packed.
    """

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int) -> None:
        self._capacity = capacity
        self._steps = steps
        self._total = sum(sizes)
        self._counts = Counter(sizes)
        self._sizes = sorted(self._counts)
        self._incumbent = best_fit(sizes, capacity)
        self._wasted = 0

    def solve(self) -> list[Bin]:
        """Return the item sizes in each bin of the best packing found."""
        lower_bound = -(-(self._total + self._forced_waste()) // self._capacity)
        path: list[Bin] = []
        branches = [self._fillings()]
        while branches and len(self._incumbent) > lower_bound and self._steps > 0:
            completion = next(branches[-1], None)
            if completion is None:
                self._complete(path)
                branches.pop()
                if path:
                    self._put_back(path.pop())
            else:
                self._take(completion)
                path.append(completion)
                branches.append(self._fillings())
        return self._incumbent

    def _complete(self, path: list[Bin]) -> None:
        """Pack the remaining items by best fit and update the incumbent if the result is better."""
        remaining_sizes = list(self._counts.elements())
        self._steps -= len(remaining_sizes)
        remaining_bins = best_fit(remaining_sizes, self._capacity)
        if len(path) + len(remaining_bins) < len(self._incumbent):
            self._incumbent = path + remaining_bins

    def _allowed_waste(self) -> int:
        return (len(self._incumbent) - 1) * self._capacity - self._total - self._wasted

    def _forced_waste(self) -> int:
        """Return a lower bound on the waste in bins holding an item over half the capacity.

        This is the space that smaller items cannot fill, even if they could be split.
        """
        waste = carry = small_index = 0
        for size in reversed(
            self._sizes[bisect_right(self._sizes, self._capacity // 2) :]
        ):
            free_space = self._capacity - size
            while self._sizes[small_index] <= free_space:
                carry += (
                    self._sizes[small_index] * self._counts[self._sizes[small_index]]
                )
                small_index += 1
            carry -= free_space * self._counts[size]
            waste = waste + max(-carry, 0)
            carry = max(carry, 0)
        return waste

    def _fillings(self) -> Iterator[Bin]:
        """Yield undominated bins with the largest item, fullest first, within the waste bound."""
        if not self._sizes:
            return
        largest = self._sizes[-1]
        free_space = self._capacity - largest
        for waste in range(
            free_space if free_space < self._sizes[0] else 0, free_space + 1
        ):
            if waste > self._allowed_waste() or self._steps <= 0:
                return
            for subset in _prioritise_large_items(
                self._subsets(free_space - waste, len(self._sizes))
            ):
                if not self._is_dominated(subset, waste):
                    yield largest, *subset
                    # After backtracking, the more expensive bound is worth computing.
                    self._steps -= len(self._sizes)
                    if max(waste, self._forced_waste()) > self._allowed_waste():
                        return

    def _subsets(self, target: int, num_sizes: int) -> Iterator[Bin]:
        """Yield item subsets that sum to ``target``, using the smallest ``num_sizes`` sizes.

        The largest item is excluded because it is already in the bin.
        """
        if target == 0:
            yield ()
            return
        sizes = self._sizes
        for index in reversed(range(bisect_right(sizes, target, hi=num_sizes))):
            size = sizes[index]
            self._steps -= 1
            # Prune if even the minimum number of items needed would exceed the target.
            if self._steps <= 0 or -(-target // size) * sizes[0] > target:
                return
            available = self._counts[size] - (size == sizes[-1])
            for count in range(min(available, target // size), 0, -1):
                for subset in self._subsets(target - count * size, index):
                    yield (size,) * count + subset

    def _is_dominated(self, subset: Bin, waste: int) -> bool:
        """Check whether an equal or larger excluded item fits in place of items in ``subset``."""
        bin_counts = Counter((*subset, self._sizes[-1]))
        subset_sums, multi_item_sums = {0}, set()
        for size in subset:
            multi_item_sums |= {total + size for total in subset_sums if total}
            subset_sums |= multi_item_sums | {size}
        self._steps -= len(subset_sums)
        for total in subset_sums:
            start = bisect_left(
                self._sizes, total if total in multi_item_sums else total + 1
            )
            candidate_sizes = self._sizes[
                start : bisect_right(self._sizes, total + waste)
            ]
            if any(self._counts[size] > bin_counts[size] for size in candidate_sizes):
                return True
        return False

    def _take(self, completion: Bin) -> None:
        self._wasted += self._capacity - sum(completion)
        for size in completion:
            self._counts[size] -= 1
            if not self._counts[size]:
                del self._counts[size], self._sizes[bisect_left(self._sizes, size)]

    def _put_back(self, completion: Bin) -> None:
        self._wasted -= self._capacity - sum(completion)
        for size in completion:
            if not self._counts[size]:
                insort(self._sizes, size)
            self._counts[size] += 1


def _prioritise_large_items(
    subsets: Iterator[Bin], lookahead: int = 3
) -> Iterator[Bin]:
    """Sort each batch of subsets to try large items first, saving small ones to fill later gaps."""
    while batch := list(islice(subsets, lookahead)):
        yield from sorted(batch, key=lambda sizes: sizes[::-1], reverse=True)
