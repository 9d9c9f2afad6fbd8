"""Test exactly-once shuffle delivery, both direct and relayed, and salting of skewed groups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.support import rows_of
from tradeassay.llm.parcels import ShuffleRouter


@pytest.mark.parametrize("fan_out", [64, 8, 4])
@pytest.mark.parametrize("salted", [False, True])
def test_delivers_each_record_exactly_once(spark, fan_out, salted):
    rng = np.random.default_rng(27)
    router = ShuffleRouter(50, salted, fan_out)
    groups = np.where(
        rng.random((50, 400)) < 1 / 3, 17, rng.integers(49, size=(50, 400))
    )
    values = rng.integers(-(2**63), 2**63, (50, 2, 400))
    packed_df = spark.createDataFrame(
        pa.concat_tables(map(router.pack, groups, values))
    )

    def serialize_group(group: int, records: np.ndarray) -> pa.Table:
        return pa.table({"group": [group], "records": [records.T.tobytes()]})

    batches = rows_of(
        router.deliver(
            packed_df, serialize_group, "group long, records binary", to_all=True
        )
    )
    batches = [
        (group, np.frombuffer(records, np.int64).reshape(-1, 2))
        for group, records in batches
    ]
    received = sorted(
        (group, *record) for group, records in batches for record in records
    )
    assert received == sorted(
        zip(groups.ravel(), values[:, 0].ravel(), values[:, 1].ravel())
    )
    assert {group for group, _ in batches} == set(range(50))
    if salted:
        assert max(len(records) for _, records in batches) < 4 * 400
    else:
        assert len(batches) == 50
