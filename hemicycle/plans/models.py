"""All models built from one set of change logs."""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from hemicycle import entities
from hemicycle.operators.versions import filter_loaded_before
from hemicycle.plans import calendar, core, marts, staging
from hemicycle.plans.schemas import STAGING
from hemicycle.session import run_concurrently
from hemicycle.settings import Settings
from hemicycle.sources import scratch
from hemicycle.sources.extract import Extract, LogReader

materialize = partial(scratch.materialize, compression=scratch.COMPRESSION_CODEC)

# Together with the ID columns, these determine which rows the models contain.
STRUCTURAL_COLUMNS = (
    "case_ids",
    "sitting_at",
    "decided_on",
    "relation_nl",
    "valid_from",
    "valid_until",
)
# Models with several downstream consumers. Each layer depends on the preceding ones.
SHARED_LAYERS = (
    tuple(STAGING),
    ("decisions_in_scope", "bridge_party_membership", "bridge_case_submitter"),
    ("fct_party_vote", "fct_member_vote", "dim_member"),
)
# The two largest logs. Most records have a single version and can skip the deduplication shuffle.
RARELY_REVISED = {
    "stg_votes": staging.stg_votes,
    "stg_case_actors": staging.stg_case_actors,
}


class Models:
    """Expose each model as a lazy DataFrame attribute that opens only the logs it needs.

    `log` returns the change log of an entity, so the same models run on an extract, a warehouse,
    or logs filtered to an earlier load time.
    """

    def __init__(self, spark: SparkSession, log: LogReader, settings: Settings) -> None:
        self.spark = spark
        self.log = log
        self.settings = settings

    @classmethod
    def of_extract(
        cls, spark: SparkSession, folder: str, settings: Settings
    ) -> "Models":
        return cls(spark, Extract(spark, folder).log, settings)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def as_loaded_before(self, cutoff: datetime) -> "Models":
        """Return point-in-time models built from the records loaded before `cutoff`."""
        return Models(
            self.spark,
            lambda e: filter_loaded_before(self.log(e), cutoff),
            self.settings,
        )

    def use(self, overrides: Mapping[str, DataFrame]) -> "Models":
        """Override the named models with the given DataFrames for all subsequent reads."""
        vars(self).update(overrides)
        return self

    def compute_once(
        self, *names: str, details: Collection[str] | None = None
    ) -> "Models":
        """Materialize these models concurrently; models first accessed later reuse the results.

        If `details` is given, only those columns, the IDs and `STRUCTURAL_COLUMNS` are stored.
        The models keep their schemas, but a query that needs a pruned column fails.
        """

        def materialize_model(df: DataFrame) -> DataFrame:
            if details is None:
                return materialize(df)
            stored_cols = [
                c
                for c in df.columns
                if c.endswith("_id") or c in {*STRUCTURAL_COLUMNS, *details}
            ]
            error_sql = "CAST(raise_error('{0} was not stored') AS {1}) AS {0}"
            exprs = (
                c if c in stored_cols else error_sql.format(c, dtype)
                for c, dtype in df.dtypes
            )
            return materialize(df.select(stored_cols)).selectExpr(*exprs)

        tables = run_concurrently(
            self.spark, materialize_model, [self[name] for name in names]
        )
        return self.use(dict(zip(names, tables)))

    def compute_shared(
        self, details: Collection[str] | None = None, *names: str
    ) -> "Models":
        """Run `compute_once` on the named shared models (default: all) in dependency order."""
        for name, staging_fn in RARELY_REVISED.items():
            if name in (names or STAGING) and name not in vars(self):
                self.use(
                    {name: staging_fn(self.log(STAGING[name]), rarely_revised=True)}
                )
        for layer in SHARED_LAYERS:
            self.compute_once(
                *(n for n in layer if not names or n in names), details=details
            )
        return self

    def offer_views(self, *names: str) -> None:
        """Register the named models as temporary views for `spark.sql`."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    @cached_property
    def stg_votes(self) -> DataFrame:
        return staging.stg_votes(self.log(entities.VOTE))

    @cached_property
    def stg_decisions(self) -> DataFrame:
        return staging.stg_decisions(self.log(entities.DECISION))

    @cached_property
    def stg_agenda_items(self) -> DataFrame:
        return staging.stg_agenda_items(self.log(entities.AGENDA_ITEM))

    @cached_property
    def stg_sittings(self) -> DataFrame:
        return staging.stg_sittings(self.log(entities.SITTING))

    @cached_property
    def stg_cases(self) -> DataFrame:
        return staging.stg_cases(self.log(entities.CASE))

    @cached_property
    def stg_case_actors(self) -> DataFrame:
        return staging.stg_case_actors(self.log(entities.CASE_ACTOR))

    @cached_property
    def stg_members(self) -> DataFrame:
        return staging.stg_members(self.log(entities.PERSON))

    @cached_property
    def stg_parties(self) -> DataFrame:
        return staging.stg_parties(self.log(entities.PARTY))

    @cached_property
    def stg_party_seats(self) -> DataFrame:
        return staging.stg_party_seats(self.log(entities.SEAT))

    @cached_property
    def stg_seat_assignments(self) -> DataFrame:
        return staging.stg_seat_assignments(self.log(entities.ASSIGNMENT))

    @cached_property
    def dim_term(self) -> DataFrame:
        return calendar.dim_term(self.spark)

    @cached_property
    def dim_date(self) -> DataFrame:
        return calendar.dim_date(self.spark, self.settings)

    @cached_property
    def dim_party(self) -> DataFrame:
        return core.dim_party(self.stg_parties, self.settings)

    @cached_property
    def dim_case(self) -> DataFrame:
        return core.dim_case(self.stg_cases, self.settings)

    @cached_property
    def decisions_in_scope(self) -> DataFrame:
        return core.decisions_in_scope(
            self.stg_decisions, self.stg_agenda_items, self.stg_sittings, self.settings
        )

    @cached_property
    def dim_decision(self) -> DataFrame:
        return self.decisions_in_scope.drop("case_ids")

    @cached_property
    def case_links(self) -> DataFrame:
        return core.case_links(self.decisions_in_scope)

    @cached_property
    def bridge_decision_case(self) -> DataFrame:
        return self.case_links.select("decision_id", "case_id")

    @cached_property
    def bridge_case_submitter(self) -> DataFrame:
        return core.bridge_case_submitter(self.stg_case_actors, self.stg_cases)

    @cached_property
    def bridge_party_membership(self) -> DataFrame:
        return core.bridge_party_membership(
            self.stg_seat_assignments, self.stg_party_seats, self.settings
        )

    @cached_property
    def member_mentions(self) -> DataFrame:
        return core.member_mentions(
            self.bridge_party_membership, self.stg_votes, self.stg_case_actors
        )

    @cached_property
    def dim_member(self) -> DataFrame:
        return core.dim_member(self.stg_members, self.member_mentions)

    @cached_property
    def dated_votes(self) -> DataFrame:
        return core.dated_votes(self.stg_votes, self.dim_decision)

    @cached_property
    def fct_party_vote(self) -> DataFrame:
        return core.fct_party_vote(self.dated_votes)

    @cached_property
    def member_votes(self) -> DataFrame:
        return core.member_votes(self.dated_votes)

    @cached_property
    def fct_member_vote(self) -> DataFrame:
        return core.fct_member_vote(self.member_votes, self.bridge_party_membership)

    @cached_property
    def int_party_votes_keyed(self) -> DataFrame:
        return core.int_party_votes_keyed(
            self.fct_party_vote, self.stg_parties, self.settings
        )

    @cached_property
    def mart_party_agreement(self) -> DataFrame:
        return marts.mart_party_agreement(
            marts.party_stances(self.int_party_votes_keyed)
        )

    @cached_property
    def mart_party_participation(self) -> DataFrame:
        return marts.mart_party_participation(self.int_party_votes_keyed)

    @cached_property
    def mart_outcomes_monthly(self) -> DataFrame:
        return marts.mart_outcomes_monthly(
            self.case_links, self.dim_case, self.settings
        )

    @cached_property
    def mart_outcomes_by_submitter(self) -> DataFrame:
        return marts.mart_outcomes_by_submitter(
            self.case_links, self.dim_case, self.bridge_case_submitter, self.settings
        )

    @cached_property
    def mart_overview(self) -> DataFrame:
        return marts.mart_overview(self.stg_votes, self.dim_decision, self.settings)
