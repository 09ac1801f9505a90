"""Feature tables that are updated incrementally, without reprocessing old events.

A distinct count cannot be updated from the previous count alone, so each table also stores facts:
the partial aggregates and distinct values for each key. Each batch appends its own facts, and
only the affected keys are reaggregated. Facts are hash-partitioned by key, so a batch reads only
the partitions containing its keys. Facts from all batches are periodically compacted into one table.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import extend
from clickloom.operators.events import clean_events
from clickloom.operators.profiles import (
    REACH,
    RFM,
    USER,
    observed_events,
    with_rfm_measures,
)
from clickloom.operators.sessions import (
    SESSION,
    SESSION_COLUMNS,
    TRAINING,
    finalize_session_features,
)
from clickloom.operators.skew import LookupTable, skew_sample
from clickloom.operators.summary import Summary
from clickloom.schemas import EVENT, Schema
from clickloom.sources.batches import HashPartitionedTable, KeyedTable
from clickloom.sources.storage import Location, scratch_scope

BATCHES_PER_COMPACTION = 16


class IncrementalTotals:
    """Persisted aggregates of a :class:`Summary`, updated from numbered batches of events."""

    def __init__(
        self, spark: SparkSession, location: str, summary: Summary, keys: list[str]
    ):
        self._summary = summary
        self._keys = keys
        facts = summary.facts(EVENT.empty(spark), keys)
        self._root = Location(spark, location)
        self._fact_schema = Schema(facts.dtypes)
        self.table = KeyedTable(
            spark,
            f"{location}/totals",
            Schema(summary.totals(facts, keys).dtypes),
            keys,
        )

    def _facts(self, kind: str, batch: int) -> HashPartitionedTable:
        return HashPartitionedTable(
            self._root.spark,
            f"{self._root.url}/{kind}/batch={batch}",
            self._fact_schema,
            self._keys,
        )

    def _newest(self, kind: str) -> int:
        return next(
            (
                n
                for n in (self._root / kind).numbered("batch")
                if self._facts(kind, n).is_complete()
            ),
            -1,
        )

    def _history(self) -> list[HashPartitionedTable]:
        """Return the latest compacted table and later fact tables, which cover each batch exactly once."""
        last_compacted = self._newest("compacted")
        deltas = (
            self._facts("facts", n)
            for n in (self._root / "facts").numbered("batch")
            if n > last_compacted
        )
        return [
            table
            for table in (self._facts("compacted", last_compacted), *deltas)
            if table.is_complete()
        ]

    def apply(self, events: DataFrame, batch: int) -> None:
        """Merge a batch. Batch numbers must increase, and already applied batches are skipped."""
        last_batch = self.table.last_batch()
        new = self._facts("facts", batch)
        if batch <= last_batch:
            if not new.is_complete():
                raise ValueError(f"batch {batch} cannot follow batch {last_batch}")
            return
        if (last_started := self._newest("facts")) not in (last_batch, batch):
            raise ValueError(
                f"batch {last_started} broke off and must be applied before batch {batch}"
            )
        new.write(self._summary.dense_facts(events, self._keys))
        history = self._history()
        with scratch_scope():
            totals = (
                self._touched_totals(new, history)
                if last_batch >= 0
                else self._summary.totals(new.read(), self._keys)
            )
            self.table.upsert(totals, batch)
        if len(history) >= BATCHES_PER_COMPACTION:
            all_facts = reduce(DataFrame.union, (table.read() for table in history))
            self._facts("compacted", batch).write(
                self._summary.over_facts().dense_facts(all_facts, self._keys)
            )

    def _touched_totals(
        self, new: HashPartitionedTable, history: list[HashPartitionedTable]
    ) -> DataFrame:
        """Recompute totals across all batches for the keys in the new batch."""
        new_facts = new.read()
        partitions = new.slots_of(new_facts)
        affected_keys = LookupTable(
            extend(new_facts.select(*self._keys).distinct(), touched="true"), self._keys
        )
        partition_facts = reduce(
            DataFrame.union, (table.read(partitions) for table in history)
        )
        affected_facts = affected_keys.attach(
            affected_keys.candidates(partition_facts)
        ).where("touched")
        return self._summary.over_facts().aggregate(
            affected_facts, self._keys, skew_sample(partition_facts)
        )


class SessionFeatureTable:
    """Training table that is updated incrementally, including late-arriving events for old sessions."""

    def __init__(self, spark: SparkSession, location: str):
        self._totals = IncrementalTotals(spark, location, TRAINING.summary(), SESSION)

    def merge(self, events: DataFrame, batch: int) -> None:
        self._totals.apply(clean_events(events), batch)

    def read(self) -> DataFrame:
        return finalize_session_features(self._totals.table.read()).selectExpr(
            *SESSION_COLUMNS
        )

    def changes_after(self, batch: int) -> DataFrame:
        """Return the table with each session's ``outcome`` since ``batch``: inserted, updated or kept."""
        table = self._totals.table
        is_unchanged = " AND ".join(
            f"{name} <=> earlier_{name}" for name in table.values
        )
        # Purchase-only sessions have totals but are excluded from the table, so they count as inserts later.
        outcome = f"CASE WHEN coalesce(earlier_n, 0) = 0 THEN 'inserted' WHEN {is_unchanged} THEN 'kept' ELSE 'updated' END"
        changes_df = extend(table.read_with_earlier(before=batch + 1), outcome=outcome)
        return finalize_session_features(changes_df).selectExpr(
            *SESSION_COLUMNS, "outcome"
        )


class UserActivityTable:
    """Core user profile metrics, updated incrementally from one cutoff date to the next."""

    def __init__(self, spark: SparkSession, location: str):
        self._totals = IncrementalTotals(spark, location, RFM | REACH, USER)

    def _cutoff(self) -> date | None:
        batch = self._totals.table.last_batch()
        return date.fromordinal(batch) if batch >= 0 else None

    def advance(self, events: DataFrame, cutoff: date) -> None:
        """Read and merge only the events between the stored cutoff and the new one."""
        self._totals.apply(
            observed_events(events, cutoff, since=self._cutoff()), cutoff.toordinal()
        )

    def read(self) -> DataFrame:
        """Return profiles as of the stored cutoff. ``outcome`` marks users new, active or idle in the last update.

        Recency is computed at read time, so rows for idle users do not need to be rewritten.
        """
        cutoff = self._cutoff()
        if cutoff is None:
            raise FileNotFoundError("no profiles have been stored yet")
        totals = self._totals.table.read_with_earlier(before=cutoff.toordinal())
        profiles = extend(
            with_rfm_measures(totals, cutoff), earlier="earlier_total_events"
        )
        return profiles.selectExpr(
            *USER,
            "total_events",
            "purchase_count",
            "unique_products",
            "n_sessions",
            "total_spend",
            "recency_days",
            "CASE WHEN earlier IS NULL THEN 'new' WHEN earlier = total_events THEN 'idle' ELSE 'active' END AS outcome",
            f"DATE '{cutoff}' AS feature_dt",
        )
