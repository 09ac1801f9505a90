"""Alert once per live session, when it is first predicted to purchase and has not yet done so.

All state is exact and held in a single streaming aggregation: one row per session and distinct value,
with the slice where it first appeared, and one row per session with its running totals. The aggregation
only emits end-of-batch values, but sessions are scored at every slice within a batch. Each batch therefore
feeds its final totals back into the query's input as the starting point for the next batch.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions import extend, named_exprs
from clickloom.models.scoring import with_scores
from clickloom.models.trees import BoostedTrees
from clickloom.operators.evaluation import DECISION_THRESHOLD
from clickloom.operators.ordering import INCLUSIVE_FRAME, over
from clickloom.operators.sessions import FEATURES, SESSION, TRAINING
from clickloom.schemas import Schema
from clickloom.session import cached
from clickloom.sources.topics import FolderSource, Topic
from clickloom.streaming.slices import GRACE_SECONDS, DownstreamSliceJob, SliceFacts

_ALERTS = Schema(
    user_session="string",
    alert_at="timestamp",
    n="bigint",
    c="bigint",
    buy_prob="double",
)
_VALUES = ("np", "nc", "nb")
_TOTALS = Schema(
    dict.fromkeys(("n", "v", "c", *_VALUES), "bigint"),
    pmax="double",
    pmin="double",
    label="int",
)
_EXTREMES = {"pmax": "max", "pmin": "min", "label": "max"}
_PAST = Schema(
    user_session="string", **{f"past_{name}": dtype for name, dtype in _TOTALS.items()}
)


def _latest_total_exprs(prefix: str) -> dict[str, str]:
    """Build ``past_*`` expressions for a session's latest totals. Totals are monotonic, so min/max gives the latest."""
    return {
        f"past_{name}": f"{_EXTREMES.get(name, 'max')}({prefix}{name})"
        for name in _TOTALS
    }


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _totals_by_slice(batch_df: DataFrame) -> DataFrame:
    """Compute running totals per session and slice from a batch of facts and updated state rows."""
    increment_exprs = {
        name: f"coalesce(past_{name}, {f'int({name} IS NOT NULL)' if name in _VALUES else name})"
        for name in _TOTALS
    }
    increments_df = batch_df.select(
        *SESSION,
        *named_exprs(
            slice_end="if(past_n IS NULL, slice_end, NULL)",
            in_batch="n IS NOT NULL",
            **increment_exprs,
        ),
    )
    agg_exprs = {name: f"{_EXTREMES.get(name, 'sum')}({name})" for name in _TOTALS}
    slices_df = increments_df.groupBy(*SESSION, "slice_end").agg(
        *named_exprs(in_batch="any(in_batch)", **agg_exprs)
    )
    # Previous totals have a null slice_end, so they sort first. They already include values from earlier batches.
    running_exprs = {
        name: f"{expr} {over(SESSION, 'slice_end', INCLUSIVE_FRAME)}"
        for name, expr in agg_exprs.items()
    }
    return extend(
        slices_df.where("in_batch OR slice_end IS NULL"), **running_exprs
    ).where("in_batch")


class IntentAlerts(DownstreamSliceJob):
    """Scores a session at the end of each slice, using leak-free features of all its events so far.

    The state is independent of the model, so the job can be restarted with a retrained one.
    """

    def __init__(
        self,
        topic: Topic,
        trees: BoostedTrees,
        location: str,
        threshold: float = DECISION_THRESHOLD,
        grace_seconds: int = GRACE_SECONDS,
    ):
        facts_job = SliceFacts(
            topic, TRAINING.summary(), f"{location}/slices", grace_seconds
        )
        super().__init__(facts_job, location, _ALERTS)
        self._trees, self._threshold = trees, threshold
        self._facts, self._past = facts_job.output, FolderSource(
            self.spark, f"{location}/totals", _PAST
        )

    def _writer(self) -> DataStreamWriter:
        facts_df = self._facts.stream()
        updates_df = _union_by_name(
            facts_df.select(*SESSION, *_VALUES, "slice_end"),
            facts_df.select(*SESSION),
            self._past.stream(),
        )
        state_df = updates_df.groupBy(*SESSION, *_VALUES).agg(
            *named_exprs(slice_end="min(slice_end)", **_latest_total_exprs("past_"))
        )
        return (
            _union_by_name(state_df, facts_df.drop(*_VALUES))
            .writeStream.outputMode("update")
            .foreachBatch(self._judge)
        )

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = with_scores(
            TRAINING.finish(_totals_by_slice(batch_df)),
            FEATURES,
            {"buy_prob": self._trees},
        )
        with cached(
            extend(
                scored_df,
                qualifies=f"label = 0 AND n > 0 AND buy_prob > {self._threshold}",
            )
        ) as flagged_df:
            if not flagged_df.count():
                return
            first_alert_exprs = named_exprs(
                alert="min(struct(slice_end AS alert_at, n, c, buy_prob))"
            )
            self._table.write(
                flagged_df.where("qualifies")
                .groupBy(*SESSION)
                .agg(*first_alert_exprs)
                .select("*", "alert.*"),
                batch_id,
            )
            # Treat alerted sessions as purchased to suppress further alerts.
            totals_df = extend(
                flagged_df, label="if(qualifies, 1, label)", pmin="nullif(pmin, 0)"
            )
            self._past.append(
                totals_df.groupBy(*SESSION).agg(*named_exprs(**_latest_total_exprs("")))
            )

    def _catch_up(self) -> None:
        """Process all available input. Each batch needs the previous batch's feedback, which rules out ``availableNow``."""
        query = self._start(processingTime="0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
