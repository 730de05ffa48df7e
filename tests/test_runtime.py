"""Tests for shared scratch storage, executor loss, concurrent execution and the CLI."""

import json
import time
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from starmill import cli
from starmill.catalog import discover_jobs
from starmill.runtime import memoize, run_concurrently, get_shared_root, write_scratch
from starmill.sources.tables import read_table
from tests.support import assert_same_rows, select


def make_mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_shared_root_uses_configured_checkpoint_dir_on_cluster():
    assert (
        get_shared_root(
            make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "name", ["location_key_null_safe", "tip_prior_review", "business_influence_rank"]
)
def test_results_survive_loss_of_shuffle_output_and_cached_blocks(
    spark, small_dir, as_if_large, name
):
    result_df = discover_jobs()[name](spark, small_dir)
    expected = [tuple(row) for row in result_df.collect()]

    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows([tuple(row) for row in result_df.collect()], expected)


def test_concurrent_steps_share_memoized_result_and_finish_before_error_is_raised(
    spark,
):
    calls = []
    slow_step = memoize(lambda: time.sleep(0.2) or calls.append("done"))
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step, slow_step)
    assert calls == ["done"]


def test_cli_lists_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    listing = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [
        name for name, description in listing if description.endswith(".")
    ] == sorted(discover_jobs())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in discover_jobs() if f"| `{name}` |" not in readme] == []


def test_cli_run_writes_to_warehouse_and_output_path(
    spark, small_dir, warehouse, tmp_path
):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "run",
            "user_dimension_load",
            small_dir,
            "--warehouse",
            warehouse.root,
            "--output",
            output_path,
        ]
    )
    assert_same_rows(spark.read.parquet(output_path), warehouse.read("users"))


def test_cli_run_cleans_up_only_its_own_scratch_dirs(spark, small_dir):
    existing_df = write_scratch(spark.range(3))
    scratch_root = Path(get_shared_root(spark).removeprefix("file:"), "starmill")
    dirs_before = set(scratch_root.glob("*"))
    cli.main(["run", "category_bridge_load", small_dir])
    assert set(scratch_root.glob("*")) == dirs_before and existing_df.count() == 3


def test_cli_run_accepts_job_parameters_and_rejects_unknown_ones(
    spark, small_dir, capsys
):
    cli.main(
        ["run", "month_row_lookup", small_dir, "--set", "year_id=17", "--whole-text"]
    )
    assert "\n|17 " in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no year; it takes: year_id"):
        cli.main(["run", "month_row_lookup", small_dir, "--set", "year=17"])
