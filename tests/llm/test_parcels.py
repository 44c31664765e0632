"""Tests that direct and two-stage shuffles deliver each record to its bucket exactly once."""

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm import parcels
from adtally.llm.words import mix64
from tests.comparing import assert_same_rows

RECORD_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8")])


@pytest.mark.parametrize(
    "route",
    [
        parcels.ShuffleRoute(50, 1),
        parcels.ShuffleRoute(50, 7),
        parcels.ShuffleRoute(50, 25),
    ],
)
def test_reducer_receives_all_bucket_records_together(
    spark, as_if_large, monkeypatch, route
):
    monkeypatch.setattr(parcels, "RECORDS_PER_BUCKET", 30)

    def pack_batches(batches):
        for batch in batches:
            records = np.array(
                [(doc_id % 333, doc_id) for doc_id in batch["id"].to_pylist()],
                RECORD_DTYPE,
            )
            yield parcels.pack(records, records["key"], route)
            yield parcels.pack(records[:0], records["key"][:0], route)

    def collect_doc_ids(records):
        return pa.record_batch({"doc_ids": [str(sorted(records["doc_id"].tolist()))]})

    packets_df = spark.range(0, 2000, 1, 5).mapInArrow(
        pack_batches, parcels.PACKET_SCHEMA
    )
    expected = [
        (str([doc_id for doc_id in range(2000) if doc_id % 333 % 50 == bucket]),)
        for bucket in range(50)
    ]
    assert_same_rows(
        parcels.shuffle_and_reduce(
            packets_df, route, RECORD_DTYPE, collect_doc_ids, "doc_ids string"
        ),
        expected,
    )


@pytest.mark.parametrize("corpus_words", [10**6, 10**10, 10**12, 10**14])
def test_avoids_small_packets_at_any_corpus_size(corpus_words):
    hashes = mix64(np.arange(400_000))
    packets = parcels.pack(
        np.zeros(len(hashes), RECORD_DTYPE),
        hashes,
        parcels.plan_shuffle_route(corpus_words),
    )
    assert len(hashes) / len(packets) > 20
