"""Plan the cheapest transfers of bytes between shards, as a minimum-cost flow over their sizes."""

import math
from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple


class Transfer(NamedTuple):
    """An assignment of ``size`` bytes from old shard ``source`` to new shard ``target``, which may be the same."""

    source: int
    target: int
    size: int


class Sites(NamedTuple):
    """The site of each shard, such as a region, and the positive per-byte transfer cost within or between sites."""

    site_of: Callable[[int], Hashable] = lambda shard: None
    cost: Callable[[Hashable, Hashable], int] = lambda source, target: 1


def split_proportionally(total: int, capacities: Sequence[float]) -> list[int]:
    """Split ``total`` into integers proportional to ``capacities``, preserving the sum."""
    if min(capacities, default=-1) < 0 or not sum(capacities):
        raise ValueError("capacities must not be negative, and one must be positive")
    prefix_sums = [0, *accumulate(map(Fraction, capacities))]
    return [
        total * end // prefix_sums[-1] - total * start // prefix_sums[-1]
        for start, end in pairwise(prefix_sums)
    ]


def plan_min_cost_transfers(
    sizes: Sequence[int], capacities: Sequence[int], sites: Sites = Sites()
) -> list[Transfer]:
    """Assign all bytes of the old shards to new shards at minimum cost, without exceeding any capacity.

    Bytes that stay in place cost nothing. Moved bytes flow through a hub node for the target site, so the network
    has O(shards * sites) arcs instead of O(shards^2). With a single site, this minimizes the bytes moved.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("the new shards cannot hold the old ones")
    network = _ResidualNetwork()
    site_hubs = {
        ("inbox", sites.site_of(shard)): None for shard in range(len(capacities))
    }
    for shard, size in enumerate(sizes):
        network.add_arc("source", ("old", shard), size)
        network.add_arc(("old", shard), ("new", shard), size)
        for hub in site_hubs:
            network.add_arc(
                ("old", shard), hub, size, sites.cost(sites.site_of(shard), hub[1])
            )
    for shard, capacity in enumerate(capacities):
        network.add_arc(("inbox", sites.site_of(shard)), ("new", shard), capacity)
        network.add_arc(("new", shard), "sink", capacity)
    network.send_all("source", "sink")

    transfers = [
        Transfer(shard, shard, network.flow(("old", shard), ("new", shard)))
        for shard in range(len(sizes))
    ]
    for hub in site_hubs:
        inflows = [network.flow(("old", shard), hub) for shard in range(len(sizes))]
        outflows = [
            network.flow(hub, ("new", shard)) for shard in range(len(capacities))
        ]
        transfers += [Transfer(*overlap) for overlap in overlaps(inflows, outflows)]
    return [transfer for transfer in transfers if transfer.size]


def overlaps(
    left_lengths: Sequence[int], right_lengths: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Treat each list as consecutive intervals and yield ``(left_index, right_index, length)`` for each overlap."""
    pending = deque(
        [index, length] for index, length in enumerate(right_lengths) if length
    )
    for index, remaining in enumerate(left_lengths):
        while remaining:
            length = min(remaining, pending[0][1])
            yield index, pending[0][0], length
            remaining, pending[0][1] = remaining - length, pending[0][1] - length
            if not pending[0][1]:
                pending.popleft()


class _ResidualNetwork:
    """A residual network for successive shortest paths, saturating all paths of one cost before the next."""

    def __init__(self):
        self._room, self._cost = defaultdict(dict), {}

    def add_arc(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> None:
        self._room[tail][head], self._room[head][tail] = capacity, 0
        self._cost[tail, head], self._cost[head, tail] = cost, -cost

    def flow(self, tail: Hashable, head: Hashable) -> int:
        return self._room[head].get(tail, 0)

    def send_all(self, source: Hashable, sink: Hashable) -> None:
        while sink in (distances := self._distances(source)):
            admissible = {tail: self._tight_arcs(tail, distances) for tail in distances}
            path = [source]
            while path:
                tail = path[-1]
                if tail == sink:
                    self._augment(path)
                    path = [source]
                elif not admissible[tail]:
                    path.pop()
                elif self._room[tail][head := admissible[tail][0]] and (
                    head == sink or admissible[head]
                ):
                    path.append(head)
                else:
                    admissible[tail].popleft()

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Compute the minimum ``(cost, hops)`` to each node with Bellman-Ford. The hop count rules out cycles."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            tail = queue.popleft()
            for head, distance in self._steps(tail, distances):
                if distance < distances.get(head, (math.inf, 0)):
                    distances[head] = distance
                    queue.append(head)
        return distances

    def _tight_arcs(self, tail: Hashable, distances: dict) -> deque:
        return deque(
            head
            for head, distance in self._steps(tail, distances)
            if distance == distances[head]
        )

    def _steps(
        self, tail: Hashable, distances: dict
    ) -> Iterator[tuple[Hashable, tuple[int, int]]]:
        cost, hops = distances[tail]
        return (
            (head, (cost + self._cost[tail, head], hops + 1))
            for head, cap in self._room[tail].items()
            if cap
        )

    def _augment(self, path: list[Hashable]) -> None:
        bottleneck = min(self._room[tail][head] for tail, head in pairwise(path))
        for tail, head in pairwise(path):
            self._room[tail][head] -= bottleneck
            self._room[head][tail] += bottleneck
