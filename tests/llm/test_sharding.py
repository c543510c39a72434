import zlib
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hemicycle.llm.frames import add_global_rank
from hemicycle.llm.queries import ring_shards
from hemicycle.llm.sharding import assign_shards, build_hash_ring
from tests.compare import sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents_df, executed_plan, stored_rows


def validated_shard_loads(rows):
    assignments = sorted_tuples(rows, "shard", "slot")
    loads = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]
    return loads


def test_assignment_skips_only_full_shards(spark):
    keys_df = (
        spark.range(3000).toDF("doc_id").withColumn("hashed", F.xxhash64("doc_id"))
    )
    sharded = assign_shards(keys_df, 7, slack=0.05, virtual_nodes=3).toArrow()
    loads, (positions, owners) = validated_shard_loads(sharded), zip(
        *build_hash_ring(7, 3)
    )
    assert max(loads.values()) == 450
    overflow_count = 0
    for key_hash, shard in sorted_tuples(sharded, "hashed", "shard"):
        probe_order = (owners * 2)[bisect_right(positions, key_hash) :]
        skipped_shards = probe_order[: probe_order.index(shard)]
        assert all(loads[skipped_shard] == 450 for skipped_shard in skipped_shards)
        overflow_count += bool(skipped_shards)
    assert overflow_count > 100


@pytest.mark.parametrize("slack, most_moved", [(0.0, 0.09), (1.0, 0.035)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    keys_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        sorted_tuples(assign_shards(keys_df, num_shards, slack=slack))
        for num_shards in (40, 41)
    )
    target_shards = [
        new for (_, old, _), (_, new, _) in zip(before, after) if old != new
    ]
    assert len(target_shards) < most_moved * len(before)
    assert not slack or set(target_shards) == {40}


def test_edge_cases_and_hot_key_are_balanced_regardless_of_partitioning(spark):
    docs_df = documents_df(
        spark, EDGE_CASE_ROWS + [(7, "copy")] * 100 + [(None, "none")] * 20, extra=True
    )
    sharded = assign_shards(docs_df.withColumn("shard", F.lit("stale")), 4).toArrow()
    assert sorted(validated_shard_loads(sharded).values()) == [33, 34, 34, 34]
    assert sorted_tuples(sharded, *docs_df.columns) == sorted_tuples(docs_df)
    assert sorted_tuples(assign_shards(docs_df.repartition(5), 4)) == sorted_tuples(
        sharded
    )


def test_global_rank_distributes_identical_rows_across_tasks(spark, spark_conf):
    spark_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df, row_count = add_global_rank(
        spark.range(4000).select(F.lit(1).alias("key")), "key"
    )
    assert sorted_tuples(ranked_df, "rank") == list(zip(range(row_count)))
    assert (
        max(n for _, n in ranked_df.groupBy(F.input_file_name()).count().collect())
        < 1000
    )


def test_ring_shards_balances_rows_without_python_udfs_or_joins(spark, realistic):
    sharded = ring_shards(spark, realistic)
    assert not any(
        operator in executed_plan(sharded)
        for operator in ("Python", "Arrow", "Pandas", "Join")
    )
    sharded = sharded.toArrow()
    loads = validated_shard_loads(sharded)
    assert (
        set(loads) == set(range(40)) and max(loads.values()) - min(loads.values()) <= 1
    )
    encoded_docs = sorted(
        (doc_id, text.encode()) for doc_id, text in stored_rows(realistic)
    )
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded_docs
    ]
    assert sorted_tuples(sharded, "doc_id", "size", "text_crc32") == expected


def test_empty_input_and_fewer_rows_than_shards(spark):
    assert sorted_tuples(assign_shards(documents_df(spark, []), 3)) == []
    loads = validated_shard_loads(
        assign_shards(documents_df(spark, EDGE_CASE_ROWS), 40)
    )
    assert set(loads.values()) == {1}
