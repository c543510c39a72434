"""Check the physical plan properties needed to scale on a large cluster."""

import re

import pytest

from hemicycle.catalog import QUERIES
from hemicycle.entities import VOTE
from hemicycle.history.current_state import CurrentState
from hemicycle.operators.intervals import interval_lookup
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.versions import first_per_key
from hemicycle.plans import models
from hemicycle.streaming.sums import RunningSums
from tests.builders import log_df, log_row, write_extract
from tests.house import house_logs


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def nothing_is_small(spark_conf):
    spark_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.mark.parametrize(
    "name",
    [
        "fct_member_vote",
        "dim_member",
        "mart_party_agreement",
        "mart_outcomes_by_submitter",
        "mart_overview",
        "check_actor_has_case",
        "member_votes_bitemporal",
        "member_agreement",
        "membership_spells",
        "party_seats_daily",
        "cosigning_parties",
        "snapshot_scope",
        "batch_reconciliation",
    ],
)
def test_plan_has_no_forced_broadcast_nested_loop_join_or_python_udf(
    spark, realistic, name
):
    plan = executed_plan(QUERIES[name](spark, realistic))
    assert not re.search("Broadcast|Cartesian|Python|Pandas", plan)


@pytest.mark.parametrize(
    "name", ["fct_member_vote", "mart_overview", "member_votes_bitemporal"]
)
def test_vote_log_is_scanned_once_with_column_pruning(spark, realistic, name):
    plan = executed_plan(QUERIES[name](spark, realistic))
    (scan,) = (line for line in plan.splitlines() if "stemming_changes" in line)
    assert "actor_naam" not in scan and "batch_id" not in scan


def test_versions_are_partially_deduplicated_before_shuffle(spark, realistic):
    plan = executed_plan(QUERIES["stg_votes"](spark, realistic))
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_each_page_is_parsed_once(spark, realistic):
    feed_plan = executed_plan(QUERIES["feed_entries"](spark, realistic))
    snapshot_plan = executed_plan(QUERIES["snapshot_items"](spark, realistic))
    assert feed_plan.count("BatchEvalPython") == 1 and "from_json" not in feed_plan
    assert snapshot_plan.count("from_json") == 1 and "Python" not in snapshot_plan
    assert "EqualTo(api,snapshot)" in snapshot_plan


@pytest.mark.parametrize(
    "join",
    [
        lambda fact_df, intervals_df: lookup_join(
            fact_df, first_per_key(intervals_df, ["key"], ["value"]), "key"
        ),
        lambda fact_df, intervals_df: interval_lookup(
            fact_df, intervals_df, "key", "day", "value"
        ),
    ],
)
def test_hot_key_triggers_aqe_skew_join(spark, spark_conf, join):
    spark_conf(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "date_from_unix_date(int(id)) AS day"
    )
    intervals_df = spark.range(1000).selectExpr(
        "id % 1000 AS key",
        "id AS value",
        "DATE '1970-01-01' AS valid_from",
        "date(NULL) AS valid_until",
    )
    aggregated_df = (
        join(fact_df, intervals_df).groupBy("key").agg({"day": "max", "value": "max"})
    )
    assert len(aggregated_df.collect()) == 1000
    assert "skew=true" in executed_plan(aggregated_df)


def shuffles_stored_table(df) -> bool:
    def walk(node, under_exchange: bool) -> bool:
        children = [node.children().apply(i) for i in range(node.children().size())]
        under_exchange = under_exchange or "Exchange" in node.nodeName()
        is_parquet_scan = node.nodeName().startswith("Scan parquet")
        return (under_exchange and is_parquet_scan) or any(
            walk(child, under_exchange) for child in children
        )

    assert "Bucketed: true" in executed_plan(df)
    return walk(df._jdf.queryExecution().executedPlan(), False)


def test_bucketed_state_is_not_shuffled_on_merge_or_read(spark, spark_conf, tmp_path):
    batch_df = log_df(spark, VOTE, [log_row(vote_id, token=1) for vote_id in "abc"])
    state = CurrentState(spark, str(tmp_path / "state"), VOTE)
    sums = RunningSums(
        spark, str(tmp_path / "sums"), "id string, n bigint", ["id"], ["n"]
    )
    state.merge(batch_df)
    sums.add(batch_df.selectExpr("id", "1L AS n"), "first")
    spark_conf(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "50"}
    )
    for df in (
        state.changes(batch_df),
        state.live_rows(),
        sums.totals(),
        sums.totals(of=batch_df),
    ):
        assert not shuffles_stored_table(df)
    assert shuffles_stored_table(state.live_rows().groupBy("soort").count())


@pytest.mark.parametrize(
    "name", ["warehouse_build", "check_unique", "check_relationships"]
)
def test_intermediate_tables_exclude_free_text_columns(
    spark, tmp_path, monkeypatch, name
):
    materialized_columns = set()
    original_materialize = models.materialize

    def spy_materialize(df):
        materialized_columns.update(df.columns)
        return original_materialize(df)

    monkeypatch.setattr(models, "materialize", spy_materialize)
    QUERIES[name](spark, write_extract(tmp_path, **house_logs())).collect()
    assert "vote_id" in materialized_columns
    assert not materialized_columns & {
        "title",
        "subject",
        "decision_text",
        "remark",
        "status",
        "citation_title",
    }
    assert name == "warehouse_build" or not materialized_columns & {
        "vote",
        "actor_name",
        "source_updated",
    }
