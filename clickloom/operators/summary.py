"""Skew-resistant grouped aggregations: sum, min, max and exact distinct count.

A :class:`Summary` specifies what to compute. It can be evaluated in a batch, updated over a
stream, or stored as partial aggregates ("facts") and merged later, always with the same result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from clickloom.functions import extend, named_exprs
from clickloom.functions.numbers import only_if
from clickloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    skew_sample,
    dedupe_within_batches,
)

_WHOLE_ROW = -1


@dataclass(frozen=True)
class Summary:
    """An aggregation spec mapping output columns to per-row SQL expressions. Nulls are ignored."""

    sums: Mapping[str, str] = field(default_factory=dict)
    least: Mapping[str, str] = field(default_factory=dict)
    greatest: Mapping[str, str] = field(default_factory=dict)
    distinct: Mapping[str, str] = field(default_factory=dict)

    def __or__(self, other: "Summary") -> "Summary":
        return Summary(
            {**self.sums, **other.sums},
            {**self.least, **other.least},
            {**self.greatest, **other.greatest},
            {**self.distinct, **other.distinct},
        )

    def where(self, condition: str) -> "Summary":
        """Return a summary that aggregates only the rows matching ``condition``."""
        specs = (self.sums, self.least, self.greatest, self.distinct)
        return Summary(
            *(
                {name: only_if(condition, sql) for name, sql in spec.items()}
                for spec in specs
            )
        )

    def over_facts(self) -> "Summary":
        """Return a summary that re-aggregates this one's plain or dense facts from any number of batches."""
        specs = (self.sums, self.least, self.greatest, self.distinct)
        return Summary(*({name: name for name in spec} for spec in specs))

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], sample_df: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate a batch DataFrame to one row per key.

        Normal groups count their few distinct values in small sets, which takes one shuffle
        and far less work than several ``count(DISTINCT)``. Hot groups are first split by value
        hash into enough buckets ("lanes") to bring each down to the size of a normal group.
        Buckets are disjoint, so their set sizes can be summed. No set grows with the data.

        Hot keys are detected eagerly, by a small job over a :func:`skew_sample` of the key
        columns. Callers that can sample more cheaply upstream can pass ``sample_df``.
        """
        count_exprs = {
            name: f"bigint(size(collect_set({name})))" for name in self.distinct
        }
        hot_keys = self._hot_keys(df, keys, sample_df)
        bucketed_df = self._lanes(df, keys, hot_keys, count_exprs)
        if not hot_keys:
            return bucketed_df
        sum_exprs = {name: f"sum({name})" for name in self.distinct}
        return bucketed_df.groupBy(*keys).agg(
            *named_exprs(**self._merged(), **sum_exprs)
        )

    def facts(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute mergeable partial aggregates, with one row per key and distinct value.

        This is a single aggregation with fixed-size state, so it also runs on a stream.
        """
        inputs_df = self.inputs(df, keys)
        if len(self.distinct) > 1:
            inputs_df = self._split(inputs_df, self._all_parts()).where(
                f"part = 0 OR {self._has_value()}"
            )
        return self.merge(inputs_df, keys)

    def dense_facts(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute a batch's partial aggregates in fewer rows by zipping the distinct columns' values.

        Values are shuffled in sets, as in :meth:`aggregate`, to avoid repeating the key per value.
        Use :meth:`over_facts` to combine several sets of dense facts.
        """
        if not self.distinct:
            return self.facts(df, keys)
        set_exprs = {name: f"sort_array(collect_set({name}))" for name in self.distinct}
        sets_df = self._lanes(df, keys, self._hot_keys(df, keys), set_exprs)
        zipped_df = sets_df.selectExpr(
            "*",
            f"posexplode_outer(arrays_zip({', '.join(set_exprs)})) AS (place, found)",
        )
        measure_exprs = {
            name: only_if("coalesce(place, 0) = 0", name) for name in self._merged()
        }
        return zipped_df.select(
            *keys,
            *named_exprs(
                **measure_exprs, **{name: f"found.{name}" for name in set_exprs}
            ),
        )

    def merge(self, partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge a union of plain :meth:`facts` outputs into one set of partial aggregates."""
        return partials_df.groupBy(*keys, *self.distinct).agg(
            *named_exprs(**self._merged())
        )

    def totals(self, partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Reduce one set of partial aggregates to one row of totals per key."""
        count_exprs = {name: f"count({name})" for name in self.distinct}
        return partials_df.groupBy(*keys).agg(
            *named_exprs(**self._merged(), **count_exprs)
        )

    def running(self, stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute running totals over a stream, for the update and complete output modes.

        Each distinct value has its own state key and is counted on its first occurrence,
        so a hot group's state is spread across all partitions.
        """
        inputs_df = self.inputs(stream_df, keys)
        if not self.distinct:
            return self.totals(inputs_df, keys)
        values_df = self._split(inputs_df, self._all_parts()).where(self._has_value())
        deduped_df = dedupe_within_batches(
            values_df.select(*keys, *self.distinct)
        ).dropDuplicates()
        partials_df = inputs_df.drop(*self.distinct).unionByName(
            deduped_df, allowMissingColumns=True
        )
        return self.totals(partials_df, keys)

    def inputs(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Select the keys and per-row aggregation inputs, aliased to their output column names."""
        return df.select(
            *keys,
            *named_exprs(**self.sums, **self.least, **self.greatest, **self.distinct),
        )

    def _merged(self) -> dict[str, str]:
        return (
            {name: f"coalesce(sum({name}), 0)" for name in self.sums}
            | {name: f"min({name})" for name in self.least}
            | {name: f"max({name})" for name in self.greatest}
        )

    def _hot_keys(
        self, df: DataFrame, keys: Sequence[str], sample_df: DataFrame | None = None
    ) -> HotKeys | None:
        return (
            find_hot_keys(sample_df or skew_sample(df), keys) if self.distinct else None
        )

    def _lanes(
        self,
        df: DataFrame,
        keys: Sequence[str],
        hot_keys: HotKeys | None,
        set_exprs: Mapping[str, str],
    ) -> DataFrame:
        """Aggregate the measures and ``set_exprs`` per key, or per hash bucket for hot keys."""
        inputs_df = self.inputs(df, keys)
        agg_exprs = named_exprs(**self._merged(), **set_exprs)
        if not hot_keys:
            return inputs_df.groupBy(*keys).agg(*agg_exprs)
        exploded_df = self._split(
            inputs_df,
            f"if({hot_keys.condition}, {self._all_parts()}, array({_WHOLE_ROW}))",
        )
        bucket_expr = f"pmod(xxhash64({', '.join(self.distinct)}), {hot_keys.parts * len(self.distinct)})"
        # Spark sorts these groups, which is fastest with a high-cardinality numeric leading key.
        bucket_expr = (
            f"if(part = {_WHOLE_ROW}, xxhash64({', '.join(keys)}), {bucket_expr})"
        )
        return exploded_df.groupBy(*named_exprs(lane=bucket_expr), *keys).agg(
            *agg_exprs
        )

    def _all_parts(self) -> str:
        return f"sequence(0, {len(self.distinct) - 1})"

    def _has_value(self) -> str:
        return " OR ".join(f"{name} IS NOT NULL" for name in self.distinct)

    def _split(self, inputs_df: DataFrame, parts_expr: str) -> DataFrame:
        """Explode to one row per part. Part i keeps distinct column i; part 0 also keeps the measures."""
        measure_exprs = {
            name: only_if(f"part IN ({_WHOLE_ROW}, 0)", name) for name in self._merged()
        }
        value_exprs = {
            name: only_if(f"part IN ({_WHOLE_ROW}, {part})", name)
            for part, name in enumerate(self.distinct)
        }
        return extend(
            extend(inputs_df, part=f"explode({parts_expr})"),
            **measure_exprs,
            **value_exprs,
        )
