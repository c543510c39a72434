"""Streaming vote aggregations that retract a vote when it is corrected or deleted.

Each micro-batch is diffed against the stored current votes to find the retractions and additions,
and only the affected decisions are updated. Each table is written before the tables it is derived
from, with the current votes last. A micro-batch replayed after a restart therefore sees unchanged
inputs for every table it has yet to write.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.analysis.decisions import sum_seats_by_vote
from hemicycle.entities import VOTE
from hemicycle.functions.text import recode
from hemicycle.history.current_state import CurrentState
from hemicycle.operators.agreement import count_stances, pair_counts_by_item
from hemicycle.operators.joins import lookup_join
from hemicycle.plans.calendar import filter_to_calendar
from hemicycle.plans.codes import VOTES
from hemicycle.plans.core import party_keys
from hemicycle.plans.marts import MONTH
from hemicycle.plans.models import Models
from hemicycle.plans.schemas import MARTS
from hemicycle.sources.scratch import COMPRESSION_CODEC, materialized
from hemicycle.sources.tables import Table
from hemicycle.streaming.job import StreamingJob
from hemicycle.streaming.sums import RunningSums, sum_amounts


class VoteCounter(StreamingJob):
    """Base class for jobs that aggregate each micro-batch's changes to the current votes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        tracked_columns = [
            "besluit_id",
            "persoon_id",
            "fractie_id",
            "soort",
            "fractie_grootte",
        ]
        self._votes = CurrentState(spark, f"{path}/votes", VOTE, tracked_columns)

    @abstractmethod
    def count(self, votes: DataFrame, label: str) -> None:
        """Add the votes whose `sign` is 1, and retract those whose `sign` is -1."""

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        with materialized(
            self._votes.changes(batch_df), compression=COMPRESSION_CODEC
        ) as changes:
            deltas = changes.selectExpr("stack(2, -1, old, 1, new) AS (sign, row)")
            votes = deltas.filter("NOT row.deleted").withColumn(
                "vote", recode("row.soort", VOTES)
            )
            votes = votes.selectExpr(
                "row.besluit_id AS decision_id",
                "row.persoon_id AS member_id",
                "row.fractie_id AS party_id",
                "row.fractie_grootte AS party_size",
                "vote",
                "sign",
            )
            self.count(votes.filter("decision_id IS NOT NULL"), str(epoch_id))
            self._votes.apply(changes, str(epoch_id))

    def rewrite(self) -> None:
        self._votes.rewrite()


class LiveTally(VoteCounter):
    """Maintains the vote count and the seats for and against each decision that has votes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        measures = ["votes", *(f"seats_{vote}" for vote in VOTES.values())]
        schema = ", ".join(
            ["decision_id string", *(f"{name} bigint" for name in measures)]
        )
        self._tally = RunningSums(
            spark, f"{path}/tally", schema, ["decision_id"], measures
        )

    def count(self, votes: DataFrame, label: str) -> None:
        deltas = votes.groupBy("decision_id").agg(
            F.sum("sign").alias("votes"), *sum_seats_by_vote("sign")
        )
        self._tally.add(deltas, label)

    def rewrite(self) -> None:
        super().rewrite()
        self._tally.rewrite()

    def result(self) -> DataFrame:
        return self._tally.totals()


class LiveAgreement(VoteCounter):
    """Incrementally maintains `mart_party_agreement`, matching a full build of the votes so far.

    Decisions and parties are snapshotted from `models` at initial setup, so that a vote is always
    retracted from the same month and party it was counted under.
    """

    def __init__(self, models: Models, path: str) -> None:
        super().__init__(models.spark, path)
        decisions = filter_to_calendar(
            models.dim_decision, "decided_on", models.settings
        )
        self._decisions = self._fixed(
            "decisions", decisions.select("decision_id", *MONTH)
        )
        self._parties = self._fixed("parties", party_keys(models.stg_parties))
        stance_schema = """term_id bigint, month_start date, item string, voter string,
            in_favour boolean, weight bigint"""
        self._stances = RunningSums(
            self.spark, f"{path}/stances", stance_schema, ["item"], ["weight"]
        )
        self._mart = Table(self.spark, f"{path}/mart", MARTS["mart_party_agreement"])

    def count(self, votes: DataFrame, label: str) -> None:
        with_month = lookup_join(
            votes.filter("member_id IS NULL"), self._decisions, "decision_id"
        )
        with_party = lookup_join(with_month, self._parties, "party_id")
        deltas = count_stances(with_party, MONTH, "decision_id", "party", weight="sign")
        with materialized(deltas, compression=COMPRESSION_CODEC) as materialized_deltas:
            self._move_stances(materialized_deltas, label)

    def _move_stances(self, deltas: DataFrame, label: str) -> None:
        previous = self._stances.totals(of=deltas).withColumn("is_move", F.lit(False))
        # Only a few rows remain per decision and party, so summing and pairing can share a shuffle.
        affected = previous.unionByName(deltas.withColumn("is_move", F.lit(True)))
        affected = self._stances.table.aligned(affected)
        # Count the affected decisions' pairs before (`sign` -1) and after (`sign` 1) the update.
        before_after = affected.withColumn(
            "sign", F.expr("explode(if(is_move, array(1), array(-1, 1)))")
        )
        before_after = sum_amounts(before_after.drop("is_move"), ["weight"])
        measures = ["decisions_both_voted", "decisions_same_vote"]
        pair_deltas = pair_counts_by_item(
            before_after.filter("weight > 0"), [*MONTH, "sign"]
        )
        pair_deltas = pair_deltas.selectExpr(
            *MONTH, "a", "b", "sign * both", "sign * same"
        )
        mart = sum_amounts(self._mart.read().union(pair_deltas), measures)
        self._mart.replace(mart.filter("decisions_both_voted > 0"), label)
        self._stances.add(deltas, label)

    def rewrite(self) -> None:
        super().rewrite()
        self._stances.rewrite()

    def result(self) -> DataFrame:
        return self._mart.read()

    def _fixed(self, name: str, df: DataFrame) -> DataFrame:
        table = Table(self.spark, f"{self.path}/{name}", df.schema.toDDL())
        table.replace(df, label="setup")
        return table.read()
