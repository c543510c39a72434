"""Incrementally refresh the agreement mart for the months affected by new loads."""

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.entities import VOTE
from hemicycle.operators.joins import filter_by_keys
from hemicycle.operators.versions import log_rows_for_records
from hemicycle.plans.calendar import filter_to_calendar
from hemicycle.plans.core import party_keys
from hemicycle.plans.models import Models
from hemicycle.plans.schemas import MARTS
from hemicycle.plans.staging import stg_votes
from hemicycle.session import run_concurrently
from hemicycle.sources.scratch import materialize
from hemicycle.sources.tables import Table

# Above this fraction of decisions, pruning the vote log costs more than resolving all votes.
PRUNING_THRESHOLD = 0.5


class MonthlyAgreement:
    """`mart_party_agreement` stored as per-run counts plus a manifest of each month's latest run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        mart_schema = MARTS["mart_party_agreement"]
        self._counts = Table(spark, f"{path}/counts", f"{mart_schema}, run string")
        self._months = Table(spark, f"{path}/months", "month_start date, run string")

    def read(self) -> DataFrame:
        counts = self._counts.read()
        manifest = F.broadcast(self._months.read())
        return (
            counts.join(manifest, manifest.columns, "left_semi")
            .select(counts.columns)
            .drop("run")
        )

    def store(self, mart: DataFrame, months: list[date] | None = None) -> None:
        """Replace the given months (all by default) with `mart`, leaving other months unchanged."""
        run_id = uuid4().hex
        self._counts.append(mart.withColumn("run", F.lit(run_id)))
        manifest = (
            self._counts.read()
            .filter(F.col("run") == run_id)
            .select("month_start", "run")
        )
        if months is not None:
            manifest = manifest.union(
                self._months.read().filter(~F.col("month_start").isin(months))
            )
        self._months.replace(manifest.distinct())

    def build(self, models: Models) -> None:
        """Store the mart for all months."""
        self.store(models.mart_party_agreement)

    def refresh(self, models: Models, since: datetime) -> list[date]:
        """Apply log rows loaded at or after `since` and return the months that were replaced.

        Only votes in those months are compared. A month with no remaining party pairs is cleared.
        """
        old_models = models.as_loaded_before(since)
        dates = [_get_decision_dates(old_models), _get_decision_dates(models)]
        old_dates, new_dates = run_concurrently(self.spark, materialize, dates)
        date_changes = _symmetric_difference(old_dates, new_dates).select("decision_id")
        affected_ids = date_changes.unionByName(
            _find_decisions_with_changed_votes(old_models, models, since)
        ).distinct()
        affected_dates = old_dates.unionByName(new_dates).join(
            affected_ids, "decision_id", "left_semi"
        )
        # Safe to collect: the calendar bounds the number of months.
        months = sorted(
            month
            for (month,) in affected_dates.select("month_start").distinct().collect()
        )
        if months:
            self.store(_compute_agreement_for_months(months, new_dates, models), months)
        return months


def _find_decisions_with_changed_votes(
    old_models: Models, models: Models, since: datetime
) -> DataFrame:
    """Return the IDs of decisions where a vote or the name of a voting party changed."""
    votes = models.log(VOTE)
    # Include all versions of a changed vote: any may be the previous or new current version.
    changed_votes = log_rows_for_records(
        votes, votes.filter(F.col("loaded_at") >= since)
    )
    renamed_parties = _symmetric_difference(
        party_keys(old_models.stg_parties), party_keys(models.stg_parties)
    )
    if not renamed_parties.isEmpty():
        changed_votes = changed_votes.unionByName(
            filter_by_keys(votes, renamed_parties.selectExpr("party_id AS fractie_id"))
        )
    return changed_votes.selectExpr("besluit_id AS decision_id")


def _compute_agreement_for_months(
    months: list[date], dates: DataFrame, models: Models
) -> DataFrame:
    """Compute the mart for `months`, pruning the log to votes ever cast in them when cheaper."""
    decisions = dates.filter(F.col("month_start").isin(months))
    votes = models.log(VOTE)
    if decisions.count() <= dates.count() * PRUNING_THRESHOLD:
        matching_votes = filter_by_keys(
            votes, decisions.selectExpr("decision_id AS besluit_id")
        )
        votes = log_rows_for_records(votes, matching_votes)
    inputs = {"stg_votes": stg_votes(votes), "dim_decision": decisions}
    return (
        Models(models.spark, models.log, models.settings)
        .use(inputs)
        .mart_party_agreement
    )


def _get_decision_dates(models: Models) -> DataFrame:
    decisions = filter_to_calendar(models.dim_decision, "decided_on", models.settings)
    return decisions.select("decision_id", "decided_on", "month_start")


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows present in exactly one input. Neither input may contain duplicates."""
    return left.unionByName(right).groupBy(*left.columns).count().filter("count = 1")
