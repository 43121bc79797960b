"""Test temporary session settings, concurrent actions and cleanup of intermediate results."""

from __future__ import annotations

import time
from pathlib import Path
from threading import Thread

import pytest

from tallyhouse.operators.graph import connected_components
from tallyhouse.scratch import (
    materialize,
    materialize_result,
    scratch_scope,
    shared_folder,
)
from tallyhouse.session import run_concurrently, default_settings


def test_default_settings_do_not_override_session_config_or_block_other_threads(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "tallyhouse.trial": "on"}

    def apply_default_settings() -> None:
        with default_settings(spark, settings):
            pass

    with default_settings(spark, settings):
        thread = Thread(target=apply_default_settings, daemon=True)
        thread.start()
        thread.join(timeout=10)
        assert not thread.is_alive()
        assert [spark.conf.get(name) for name in settings] == ["8", "on"]
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.3))
        )
    assert completed


def test_intermediate_results_remain_in_shared_folder_until_scope_exits(spark):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    with scratch_scope(spark):
        (file_uri,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(shared_folder(spark))
    assert not path.exists()


def test_iterative_computation_leaves_only_final_result_on_disk(spark):
    def list_scratch_dirs() -> set[Path]:
        return {
            *Path(shared_folder(spark)).glob("rows-*"),
            *Path(shared_folder(spark)).glob("step-*"),
        }

    initial_dirs = list_scratch_dirs()
    edges_df = spark.range(1, 20).selectExpr("id AS node", "id - 1 AS parent")
    assert (
        connected_components(edges_df).count() == 19
        and len(list_scratch_dirs() - initial_dirs) == 1
    )
    assert (
        materialize_result(spark, lambda: materialize(edges_df).limit(5)).count() == 5
        and len(list_scratch_dirs() - initial_dirs) == 2
    )
