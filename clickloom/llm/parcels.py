"""Shuffle large numbers of small fixed-width records by batching them into binary payloads.

With one row per word hash, Spark's row overhead would exceed the data itself. Each task therefore
sends its records for a destination as one compressed payload (the ``parcel`` column). With millions
of destinations, a payload would hold only a record or two, so it covers a range of destinations
instead, and an additional shuffle merges the payloads of each range and splits them into narrower ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from clickloom.functions import extend
from clickloom.llm.arrays import (
    lengths_to_offsets,
    stable_argsort,
    slice_by_weight,
    release_memory,
    run_offsets,
)
from clickloom.llm.corpus import GROUPS_PER_TASK, group_round_robin, num_partitions_for

PAYLOAD_SCHEMA = "destination int, records int, parcel binary"
# Maximum number of ways records are split in one shuffle stage.
FAN_OUT = 4_096

_MAX_BUFFERED_RECORDS = 1_000_000
_DESTINATION_DTYPE = np.dtype("<i4")


def _as_bytes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(-1, records.itemsize)


def _compress(rows: np.ndarray, destinations: np.ndarray, span: int) -> pa.RecordBatch:
    """Build one payload per range of ``span`` destinations. Records needing another shuffle include their destination."""
    if span > 1:
        rows = np.hstack((rows, _as_bytes(destinations.astype(_DESTINATION_DTYPE))))
        destinations = destinations // span
    order = stable_argsort(destinations)
    codec = pa.Codec("zstd")
    destinations = destinations[order]
    offsets = run_offsets(destinations)
    # Transpose into byte planes so that the unused high bytes of ids and counts compress to almost nothing.
    byte_planes = rows.take(order, axis=0).T
    payloads = [
        codec.compress(byte_planes[:, start:stop].tobytes(), asbytes=True)
        for start, stop in zip(offsets, offsets[1:])
    ]
    return pa.record_batch(
        {
            "destination": destinations[offsets[:-1]].astype(np.int32),
            "records": np.diff(offsets).astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _decompress(payloads: pa.Table | pa.RecordBatch, record_size: int) -> np.ndarray:
    offsets = lengths_to_offsets(payloads["records"].to_numpy())
    codec = pa.Codec("zstd")
    rows = np.empty((offsets[-1], record_size), np.uint8)
    for start, stop, payload in zip(offsets, offsets[1:], payloads["parcel"]):
        byte_planes = codec.decompress(
            payload.as_buffer(), (stop - start) * record_size
        )
        rows[start:stop] = (
            np.frombuffer(byte_planes, np.uint8).reshape(record_size, -1).T
        )
    return rows


@dataclass(frozen=True)
class RecordShuffle:
    """Shuffles records of dtype ``layout`` into ``destinations`` groups, numbered from 0."""

    layout: np.dtype
    destinations: int
    fan_out: int = FAN_OUT

    def _spans(self) -> list[int]:
        """Return the number of destinations a payload covers in each shuffle stage. The last is always 1."""
        spans = [1]
        while spans[0] * self.fan_out < self.destinations:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def pack(self, records: np.ndarray, destinations: np.ndarray) -> pa.RecordBatch:
        """Serialize records into ``PAYLOAD_SCHEMA`` rows that route each record to its destination."""
        return _compress(_as_bytes(records), destinations, self._spans()[0])

    def deliver(self, payloads: DataFrame) -> GroupedData:
        """Shuffle payloads into one group per ``destination``, ready for ``applyInArrow``."""
        for span in self._spans()[1:]:
            payloads = self._split(payloads, span)
        return group_round_robin(payloads, "destination", self.destinations)

    def unpack(self, payloads: pa.Table) -> np.ndarray:
        """Deserialize shuffled payloads into records, in no particular order."""
        release_memory()
        return _decompress(payloads, self.layout.itemsize).view(self.layout).ravel()

    def _split(self, payloads: DataFrame, span: int) -> DataFrame:
        """Repack payloads into ranges of ``span`` destinations, spreading each input range across multiple tasks."""
        record_size = self.layout.itemsize

        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slice_by_weight(
                    batch["records"].to_numpy(), _MAX_BUFFERED_RECORDS
                ):
                    rows, destination_bytes = np.hsplit(
                        _decompress(
                            batch[chunk], record_size + _DESTINATION_DTYPE.itemsize
                        ),
                        [record_size],
                    )
                    yield _compress(
                        rows,
                        destination_bytes.copy().view(_DESTINATION_DTYPE).ravel(),
                        span,
                    )

        n_tasks = num_partitions_for(
            payloads.sparkSession, self.destinations, GROUPS_PER_TASK
        )
        tasks_per_range = math.ceil(
            n_tasks / math.ceil(self.destinations / (span * self.fan_out))
        )
        salted = extend(
            payloads,
            task=f"destination * {tasks_per_range} + spark_partition_id() % {tasks_per_range}",
        )
        return (
            salted.repartitionById(n_tasks, "task")
            .sortWithinPartitions("destination")
            .mapInArrow(repack, PAYLOAD_SCHEMA)
        )
