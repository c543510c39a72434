"""Incremental join of signers to their cases across two streams.

Spark's stream-stream join is append-only. Here either side may be updated or deleted at any time,
so both are materialized as tables and a match is recomputed whenever either side changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.entities import CASE, CASE_ACTOR
from hemicycle.functions.text import recode
from hemicycle.history.current_state import CurrentState
from hemicycle.operators.joins import lookup_join
from hemicycle.plans.codes import CASE_TYPES, OTHER_CASE_TYPE, SIGNING_RELATIONS
from hemicycle.sources.extract import LogReader
from hemicycle.sources.scratch import materialized
from hemicycle.streaming.job import StreamingJob
from hemicycle.streaming.sums import RunningSums

MATCH_SCHEMA = """case_actor_id string, case_id string, relation string, actor_party string,
    state string, case_type string, lane int, sign bigint"""
# Number of salt values (the `lane` column) used to spread one case's signers across buckets.
NUM_SALTS = 16

_SIGNER_COLUMNS = ("case_actor_id", "case_id", "relation", "actor_party", "sign")


def union_actor_and_case_logs(read_log: LogReader) -> DataFrame:
    """Union the actor and case logs into the input stream for `SignerMatches`."""
    actors = read_log(CASE_ACTOR).withColumn("is_case", F.lit(False))
    cases = read_log(CASE).withColumn("is_case", F.lit(True))
    return actors.unionByName(cases, allowMissingColumns=True)


class SignerMatches(StreamingJob):
    """Maintains every current submitter and co-signer with the state of their case.

    The state is `matched`, `case_deleted`, `waiting` if the case has not arrived yet, or
    `no_case` if the signer has no case ID.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        actor_columns = ["zaak_id", "relatie", "actor_fractie"]
        self._actors = CurrentState(spark, f"{path}/actors", CASE_ACTOR, actor_columns)
        self._cases = CurrentState(spark, f"{path}/cases", CASE, ["soort"])
        self._matches = RunningSums(
            spark, f"{path}/matches", MATCH_SCHEMA, ["case_id", "lane"], ["sign"]
        )

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        # Actors are written last, so a replayed micro-batch detects the same actor changes.
        cases = batch_df.filter("is_case")
        label = str(epoch_id)
        self._cases.apply(self._cases.changes(cases), label)
        salted_keys = cases.selectExpr(
            "id AS case_id", f"explode(sequence(0, {NUM_SALTS - 1})) AS lane"
        )
        stale_matches = self._matches.totals(of=salted_keys)
        with materialized(
            self._actors.changes(batch_df.filter("NOT is_case"))
        ) as changes:
            signers = _signer_deltas(changes).unionByName(
                stale_matches.select(*_SIGNER_COLUMNS)
            )
            signer_cases = self._cases.rows(of=signers.selectExpr("case_id AS id"))
            matches = _with_case_state(
                signers, signer_cases.withColumnRenamed("id", "case_id")
            )
            matches = matches.withColumn(
                "lane", F.pmod(F.hash("case_actor_id"), F.lit(NUM_SALTS))
            )
            retractions = stale_matches.withColumn("sign", -F.col("sign"))
            self._matches.add(matches.unionByName(retractions), label)
            self._actors.apply(changes, label)

    def rewrite(self) -> None:
        for state_table in (self._actors, self._cases, self._matches):
            state_table.rewrite()

    def result(self) -> DataFrame:
        return self._matches.totals().drop("lane", "sign")


def _signer_deltas(changes: DataFrame) -> DataFrame:
    """Convert actor changes to signer retractions (`sign` -1) and additions (`sign` 1)."""
    return (
        changes.selectExpr("stack(2, -1L, old, 1L, new) AS (sign, row)")
        .withColumn("relation", recode("row.relatie", SIGNING_RELATIONS))
        .filter("NOT row.deleted AND relation IS NOT NULL")
        .select("row.id", "row.zaak_id", "relation", "row.actor_fractie", "sign")
        .toDF(*_SIGNER_COLUMNS)
    )


def _with_case_state(signers: DataFrame, cases: DataFrame) -> DataFrame:
    state_expr = """
        CASE WHEN case_id IS NULL THEN 'no_case' WHEN deleted IS NULL THEN 'waiting'
        WHEN deleted THEN 'case_deleted' ELSE 'matched' END"""
    case_type = F.when(~F.col("deleted"), recode("soort", CASE_TYPES, OTHER_CASE_TYPE))
    return lookup_join(signers, cases, "case_id", "left").select(
        *signers.columns,
        F.expr(state_expr).alias("state"),
        case_type.alias("case_type"),
    )
