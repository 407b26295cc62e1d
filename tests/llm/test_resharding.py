import random
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from swapmeet.llm import queries
from swapmeet.llm.resharding import ShardedTable, reshard
from swapmeet.llm.transfers import Sites, plan_min_cost_transfers, split_proportionally
from tests.compare import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, table


def get_shard_sizes(sharded: ShardedTable) -> list[int]:
    return [sum(file.size for file in files) for files in sharded.shards]


def assert_contiguous_positions(rows) -> None:
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize("seed", range(25))
def test_transfer_cost_matches_brute_force_minimum(seed):
    rng = random.Random(seed)
    sources = rng.choices(range(5), k=6)
    targets = rng.choices(range(6), k=7)
    costs = {(a, b): rng.randint(1, 20) for a in range(3) for b in range(3)}

    def get_cost(source: int, target: int) -> int:
        return 0 if source == target else costs[source % 3, target % 3]

    sizes = [sources.count(shard) for shard in range(5)]
    capacities = [targets.count(shard) for shard in range(6)]
    transfers = plan_min_cost_transfers(
        sizes, capacities, Sites(lambda shard: shard % 3, lambda *pair: costs[pair])
    )
    moves = [
        (source, target) for source, target, size in transfers for _ in range(size)
    ]
    assert Counter(source for source, _ in moves) == Counter(sources) and Counter(
        target for _, target in moves
    ) <= Counter(targets)
    assert sum(get_cost(*move) for move in moves) == min(
        sum(map(get_cost, sources, assignment)) for assignment in permutations(targets)
    )


def test_large_transfer_plan_moves_only_excess_bytes():
    rng = random.Random(1)
    sizes = [rng.randrange(10**10) for _ in range(20_000)]
    capacities = split_proportionally(sum(sizes), [1] * 25_000)
    moved_bytes = sum(
        size
        for source, target, size in plan_min_cost_transfers(sizes, capacities)
        if source != target
    )
    assert moved_bytes == sum(
        max(size - capacity, 0) for size, capacity in zip(sizes, capacities)
    )


def test_rewrites_only_files_with_moved_rows(spark, tmp_path):
    (folder := tmp_path / "old shards").mkdir()
    for name, count in (("a", 50), ("b [1]", 10_000), ("c", 1000)):
        texts = (EDGE_CASE_TEXTS * count)[:count]
        pq.write_table(
            pa.table(
                {"doc_id": [None, 1] * (count // 2), "text": texts, "shard": texts}
            ),
            folder / name,
        )
    original = ShardedTable.of_files(spark, str(folder))
    expanded = reshard(spark, original, [1, 2, 1, 0, 3], str(tmp_path / "new"))
    assert get_shard_sizes(expanded) == pytest.approx(
        split_proportionally(sum(get_shard_sizes(original)), [1, 2, 1, 0, 3]), abs=40
    )
    assert [
        expanded.shards[shard][0] == original.shards[shard][0] for shard in range(3)
    ] == [True, False, True]

    merged = reshard(spark, expanded, [1, 1], str(tmp_path / "new"))
    assert get_shard_sizes(merged)[0] == pytest.approx(
        get_shard_sizes(merged)[1], abs=40
    )
    assert reshard(spark, merged, get_shard_sizes(merged)) == merged
    assert to_multiset(merged.read(spark).select("doc_id", "text")) == to_multiset(
        original.read(spark).select("doc_id", "text")
    )
    assert_contiguous_positions(merged.read(spark).collect())


@pytest.mark.parametrize(
    "texts", [[], ["x" * 3_000_000, "y"]], ids=["empty", "one row larger than a shard"]
)
def test_handles_fewer_rows_than_shards(spark, tmp_path, texts):
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "old"))
    resharded = reshard(
        spark, ShardedTable.of_files(spark, str(tmp_path / "old")), [1] * 5
    )
    assert to_multiset(resharded.read(spark).select("doc_id", "text")) == Counter(
        enumerate(texts)
    )


def test_sample_is_balanced_across_forty_shards(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = queries.resharded_documents(spark, folder).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    docs = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()) + 16,
            zlib.crc32(doc["text"].encode()),
        )
        for doc in docs
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    max_row_size = max(row.size for row in rows)
    assert [sizes[shard] for shard in range(40)] == pytest.approx(
        [sizes.total() / 40] * 40, abs=max_row_size
    )
    assert_contiguous_positions(rows)
