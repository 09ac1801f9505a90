import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.parcels import PAYLOAD_SCHEMA, RecordShuffle
from tests.support import get_physical_plan, collect_sorted_rows

RECORD = np.dtype([("to", "<u2"), ("value", "<i8")])


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-(2**63), 2**63 - 1))))
def test_pack_unpack_returns_records_sorted_by_destination(rows):
    records = np.array(rows, RECORD)
    shuffle = RecordShuffle(RECORD, 4)
    assert shuffle.unpack(
        pa.table(shuffle.pack(records, records["to"]))
    ).tolist() == sorted(rows, key=lambda row: row[0])


@pytest.mark.parametrize(("fan_out", "shuffles"), [(64, 1), (8, 2), (4, 3)])
def test_shuffle_delivers_records_exactly_once_within_fan_out_limit(
    spark, fan_out, shuffles
):
    shuffle = RecordShuffle(RECORD, 50, fan_out)

    def pack_batches(batches):
        for batch in batches:
            records = np.array(
                [(value * value % 50, value) for value in batch["id"].to_pylist()],
                shuffle.layout,
            )
            yield shuffle.pack(records, records["to"])

    def unpack_payloads(payloads):
        values = shuffle.unpack(payloads)["value"].copy()
        return pa.table(
            {"value": values, "at": pa.repeat(payloads["destination"][0], len(values))}
        )

    packed_df = spark.range(0, 3_000, numPartitions=3).mapInArrow(
        pack_batches, PAYLOAD_SCHEMA
    )
    unpacked_df = shuffle.deliver(packed_df).applyInArrow(
        unpack_payloads, "value long, at int"
    )
    assert (
        packed_df.count() <= 3 * fan_out
        and get_physical_plan(unpacked_df).count("Exchange") == shuffles
    )
    assert sorted(collect_sorted_rows(unpacked_df)) == [
        (value, value * value % 50) for value in range(3_000)
    ]
