import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loyalist.llm import shuffled_shards as shards
from tests.llm.rows import ODD_TEXTS, folder


@pytest.mark.parametrize("n", [1, 2, 5, 40, 41, 1000])
def test_permutation_reaches_every_number_once(spark, n):
    grid = shards.grid_of(n)
    assert grid[0] * grid[1] - n < grid[0]
    size = grid[0] * grid[1]
    found = [r[0] for r in spark.range(size).select(shards.permuted(F.col("id"), grid, 3)).collect()]
    assert sorted(found) == list(range(size))


def test_counts_differ_by_one_and_slots_have_no_gap(spark):
    for n in (1, 39, 333):
        placed = shards.shuffled_shards(spark, spark.range(n), ["id"], shards=7, seed=n).collect()
        by_shard = Counter(r["shard"] for r in placed)
        assert sorted(r["id"] for r in placed) == list(range(n))
        assert max(by_shard.values()) - min(by_shard[s] for s in range(7)) <= 1
        assert {(r["shard"], r["slot"]) for r in placed} == {(s, k) for s in by_shard for k in range(by_shard[s])}


def test_places_are_reproducible_and_shuffled(spark):
    places = lambda rows, seed=1: {r["id"]: (r["shard"], r["slot"]) for r in shards.shuffled_shards(spark, rows, ["id"], 10, seed).collect()}
    first = places(spark.range(0, 500, 1, 3))
    assert first == places(spark.range(0, 500, 1, 11).orderBy(F.desc("id"))) != places(spark.range(500), 2)
    assert sum(first[k][0] == first[k + 1][0] for k in range(499)) < 100


def test_documents_with_odd_and_repeated_rows(spark):
    rows = [*enumerate(ODD_TEXTS), (None, "a"), (None, "a"), (3, "word")]
    found = shards.document_shards(spark, folder(spark, documents=rows)).collect()
    expected = Counter((k, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for k, t in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == expected
    assert len({(r["shard"], r["slot"]) for r in found}) == len(rows)
    assert {(r["law"], r["grown_shard"]) for r in found} == {("rows", None)}
    assert shards.document_shards(spark, folder(spark, documents=[])).count() == 0


def test_other_columns_stay(spark):
    rows = spark.createDataFrame([(1, "x", "a"), (2, "y", "b")], "id long, number string, shard string")
    found = shards.shuffled_shards(spark, rows, ["id"])
    assert found.columns == ["id", "number", "shard", "slot"]
    assert {(r["number"], r["slot"]) for r in found.collect()} == {("x", 0), ("y", 0)}
