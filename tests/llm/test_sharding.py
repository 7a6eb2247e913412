from __future__ import annotations

from collections import defaultdict

from ledgermarts.llm import sharding


def test_slots_move_little_when_loads_or_shards_change():
    loads = {s: 1000 + (s * 7919) % 500 for s in range(4096)}
    first = sharding.assign_slots(loads, 24)
    per_shard = defaultdict(int)
    for slot, shard in first.items():
        per_shard[shard] += loads[slot]
    assert len(first) == 4096 and len(per_shard) == 24
    assert max(per_shard.values()) - min(per_shard.values()) < 1500
    grown = sharding.assign_slots(loads, 25, first)
    moved = [s for s in first if first[s] != grown[s]]
    assert len(moved) < 4096 / 25 * 1.2 and {grown[s] for s in moved} == {24}
    shrunk = sharding.assign_slots(loads, 20, first)
    assert all(shrunk[s] == k for s, k in first.items() if k < 20) and max(shrunk.values()) == 19


def test_records_fill_shards_evenly_and_without_gaps(spark, tmp_path):
    rows = [(i, "k", 10 + i % 90, None) for i in range(3000)] + [(None, None, None, None), (None, None, 5, None), (7, "k", 17, None)]
    records = spark.createDataFrame(rows, "doc_id long, kind string, size long, shard string")
    columns = ["doc_id", "kind"]
    loads = sharding.slot_loads(records, columns, "size")
    shard_of = sharding.assign_slots({s: b for s, (b, _) in loads.items()}, 6)
    slot_map = sharding.store_map(spark, str(tmp_path / "map"), 1, shard_of, loads)
    got = sharding.shard_records(records, columns, slot_map).collect()
    assert len(got) == len(rows)
    places, size = defaultdict(list), defaultdict(int)
    for r in got:
        places[r.shard].append(r.position)
        size[r.shard] += r["size"] or 0
    assert sorted(places) == list(range(6))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(size.values()) - min(size.values()) <= 100
    again = sharding.read_map(spark, str(tmp_path / "map"), 1)
    assert {r.slot: r.shard for r in again.collect()} == shard_of
    assert sharding.shard_records(records.limit(0), columns, slot_map).count() == 0
