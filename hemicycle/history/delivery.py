"""Delivery metrics for source changes. Each function takes the union of all change logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.times import SECONDS_PER_DAY, seconds_between, utc_month
from hemicycle.operators.sequences import HOT_KEY_ROWS, split_by_heat, with_earlier_max

# 2^14 HyperLogLog registers give a relative standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_feed_lateness(
    logs: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Count replayed, out-of-order and late changes per entity and load month."""
    record_key = ["id", "entity"]

    def deduplicate_with_earlier_max(df: DataFrame, hot: bool) -> DataFrame:
        deduplicated = df.groupBy(*record_key, "resume_token", "source_updated").agg(
            F.min(F.struct("loaded_at", "deleted", "api_updated")).alias("first"),
            F.count("*").alias("deliveries"),
        )
        return with_earlier_max(
            deduplicated, record_key, "resume_token", "source_updated", hot
        )

    changes = split_by_heat(
        logs.filter("resume_token IS NOT NULL"),
        record_key,
        deduplicate_with_earlier_max,
        hot_key_rows,
    )
    publish_lag = seconds_between("source_updated", "first.api_updated")
    return changes.groupBy(
        "entity", utc_month("first.loaded_at").alias("load_month")
    ).agg(
        F.expr("count(*) AS changes"),
        F.expr("count_if(first.deleted) AS tombstones"),
        F.expr("sum(deliveries - 1) AS replays"),
        F.expr("count_if(source_updated < earlier_max) AS out_of_order"),
        F.expr("count_if(source_updated = earlier_max) AS republished"),
        F.count_if(publish_lag > SECONDS_PER_DAY).alias("published_late"),
    )


def profile_logs(logs: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids per entity, by load month and overall (null month).

    The overall estimate merges the monthly sketches, so the logs are scanned only once.
    """
    monthly = logs.groupBy("entity", utc_month("loaded_at").alias("load_month")).agg(
        F.count("*").alias("log_rows"), F.hll_sketch_agg("id", SKETCH_BITS).alias("ids")
    )
    with_overall = monthly.withColumn(
        "load_month", F.expr("explode(array(load_month, NULL))")
    )
    return with_overall.groupBy("entity", "load_month").agg(
        F.sum("log_rows").alias("log_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_ids"),
    )


def compute_publish_lag(logs: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the maximum of publish lag per entity and origin."""
    lag = seconds_between("source_updated", "api_updated")
    quantiles = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    lags = logs.withColumn("lag", lag).filter("lag IS NOT NULL")
    return lags.groupBy("entity", "origin").agg(
        F.count("*").alias("row_count"),
        quantiles[0].alias("p50_seconds"),
        quantiles[1].alias("p90_seconds"),
        quantiles[2].alias("p99_seconds"),
        F.max("lag").alias("max_seconds"),
    )
