"""Named queries over an extract for change log versions, revisions and delivery metrics."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.entities import ASSIGNMENT, DECISION, ENTITIES, SEAT, VOTE
from hemicycle.history import delivery, revisions
from hemicycle.history.current_state import CurrentState
from hemicycle.operators import versions
from hemicycle.operators.joins import union_all
from hemicycle.plans.models import Models
from hemicycle.settings import PINNED_SETTINGS
from hemicycle.sources.extract import Extract, union_logs
from hemicycle.sources.scratch import new_scratch_path

START_OF_YEAR = datetime(2026, 1, 1, tzinfo=UTC)
MERGE_CUTOFFS = (datetime(2025, 7, 1, tzinfo=UTC), datetime(2026, 3, 1, tzinfo=UTC))


def replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the vote log to one row per version, with its delivery count."""
    return versions.deduplicate_versions(Extract(spark, folder).log(VOTE))


def snapshot_feed_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Find column mismatches between the snapshot and the feed for the same record version."""
    read_log = Extract(spark, folder).log
    return union_all(
        versions.origin_mismatches(read_log(entity), entity.columns).selectExpr(
            f"'{entity.name}' AS entity", "*"
        )
        for entity in ENTITIES
    )


def votes_as_of(
    spark: SparkSession, folder: str, instant: datetime = START_OF_YEAR
) -> DataFrame:
    """Return the votes as recorded in the source as of `instant`."""
    votes = versions.rows_as_of(Extract(spark, folder).log(VOTE), instant)
    return votes.select("id", "source_updated", "resume_token", *VOTE.columns)


def vote_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each version of a vote with its validity interval (SCD Type 2)."""
    columns = ["besluit_id", "fractie_id", "persoon_id", "soort", "vergissing"]
    return versions.version_history(Extract(spark, folder).log(VOTE), columns)


def current_votes_merge(
    spark: SparkSession,
    folder: str,
    cutoffs: Sequence[datetime] = MERGE_CUTOFFS,
    order: Sequence[int] = (0, 1, 2, 1),
) -> DataFrame:
    """Merge the vote log into a current-state table in batches and return the non-deleted votes.

    `cutoffs` splits the log by load time, and `order` lists the batch indexes to merge. By default
    the middle batch is replayed.
    """
    log = Extract(spark, folder).log(VOTE)
    cutoff_filters = [
        F.lit(True),
        *(F.col("loaded_at") >= cutoff for cutoff in cutoffs),
        F.lit(False),
    ]
    batches = [log.filter(start & ~end) for start, end in pairwise(cutoff_filters)]
    state = CurrentState(spark, new_scratch_path(spark, "current-votes"), VOTE)
    for batch_index in order:
        state.merge(batches[batch_index])
    return state.live_rows()


def net_changes_between(
    spark: SparkSession, folder: str, since: datetime = START_OF_YEAR
) -> DataFrame:
    """Return the net inserts, updates and deletes of decisions loaded at or after `since`."""
    return versions.net_changes(
        Extract(spark, folder).log(DECISION), DECISION.columns, since
    )


def outcomes_restatement(
    spark: SparkSession, folder: str, known_at: datetime = START_OF_YEAR
) -> DataFrame:
    """Return the monthly outcome counts restated by data loaded since `known_at`."""
    current = Models.of_extract(spark, folder, PINNED_SETTINGS)
    previous = current.as_loaded_before(known_at)
    return revisions.find_restated_outcomes(
        previous.mart_outcomes_monthly, current.mart_outcomes_monthly, known_at.date()
    )


def member_votes_bitemporal(spark: SparkSession, folder: str) -> DataFrame:
    """Return member votes with the party as currently known and as known on the vote date."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    as_of_membership = revisions.build_point_in_time_membership(
        models.log(ASSIGNMENT), models.log(SEAT), PINNED_SETTINGS.zone
    )
    return revisions.compare_vote_affiliations(
        models.member_votes, models.bridge_party_membership, as_of_membership
    )


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the late, out-of-order and replayed changes in each feed."""
    return delivery.compute_feed_lateness(union_logs(Extract(spark, folder).log))


def approx_log_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct records loaded for each entity, per month and overall."""
    return delivery.profile_logs(union_logs(Extract(spark, folder).log))


def approx_publish_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the lag between a source change and its publication."""
    return delivery.compute_publish_lag(union_logs(Extract(spark, folder).log))
