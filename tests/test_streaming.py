"""Tests that streams recover from a failure without losing or duplicating rows."""

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from adtally.sources.releases import Release
from adtally.streaming.first_copies import drop_nearby_copies
from tests.exports import write_rows


@pytest.fixture
def deliver(tmp_path):
    def write_batch(feed, *rows) -> None:
        folder = tmp_path / "in" / feed.name
        write_rows(folder / f"{len(list(folder.glob('*')))}.parquet", feed, rows)

    return write_batch


def run_with_publish_failure(job, fail_after_publish: bool) -> None:
    original_publish = Release.publish

    def fail_publish(release, **kwargs):
        if fail_after_publish:
            original_publish(release, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Release, "publish", fail_publish)
        job.catch_up()


def test_keys_are_deduplicated_and_sorted_in_byte_order_per_bounded_run(monkeypatch):
    batches = [
        pa.record_batch({"row_key_1": keys, "row_key_2": [7, 7, 7]})
        for keys in ([-1, 2, 2], [2, 256, 1])
    ]

    def get_emitted_keys() -> list[int]:
        return pa.Table.from_batches(drop_nearby_copies(iter(batches)))[
            "row_key_1"
        ].to_pylist()

    assert get_emitted_keys() == [256, 1, 2, -1]
    monkeypatch.setattr("adtally.streaming.first_copies.BYTES_PER_RUN", 1)
    assert get_emitted_keys() == [2, -1, 256, 1, 2]
