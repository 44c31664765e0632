"""Tests for releases, keyed tables and scratch space."""

from datetime import date
from unittest.mock import Mock

import pytest

from adtally.incremental.batches import filter_to_matching_days, stage_by_day
from adtally.sources.releases import (
    begin_release,
    get_current_release,
    read_table,
    replace_table,
)
from adtally.sources.scratch import create_scratch_folder, get_shared_folder
from tests.comparing import get_final_plan
from tests.exports import table


def test_readers_see_only_latest_published_release(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_current_release(spark, folder)
    replace_table(spark.range(3), folder, "numbers")
    begin_release(spark, folder, "stopped").write("numbers", spark.range(4))
    assert read_table(spark, folder, "numbers").count() == 3
    replace_table(spark.range(5), folder, "numbers")
    replace_table(spark.range(6), folder, "others")
    assert read_table(spark, folder, "numbers", "id bigint").count() == 5


def test_release_name_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="name"):
        begin_release(spark, str(tmp_path), "x/../../elsewhere")


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "trial").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_date_filter_is_pushed_down_and_keeps_all_matching_dates(spark):
    days = [date(226, 1, 1), date(1582, 10, 10), date(2026, 1, 1), date(9999, 12, 31)]
    staged_df = stage_by_day(
        table(spark, "date_id date", [[day] for day in [*days, None]])
    )
    for day in days:
        assert filter_to_matching_days(staged_df, [day]).collect() == [(day,)]
    assert filter_to_matching_days(staged_df, staged_df).count() == len(days)
    assert filter_to_matching_days(staged_df, []).isEmpty()
    assert "EqualTo(date_id,2026-01-01)" in get_final_plan(
        filter_to_matching_days(staged_df, [date(2026, 1, 1)])
    )


def test_session_config_overrides_existing_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = "hdfs:///shared"
    mock_spark.sparkContext.getCheckpointDir.return_value = "file:/tmp/elsewhere"
    get_shared_folder(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
