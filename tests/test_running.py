"""Test the CLI, retries and the shared directory."""

from types import SimpleNamespace

import pytest

from rankdrift import cli
from rankdrift.runtime import (
    checkpoint,
    run_in_parallel,
    get_shared_dir,
    run_with_retries,
)
from rankdrift.sources.feeds import PROTOCOL_SNAPSHOTS
from tests.comparison import assert_rows
from tests.feeds import march_time, make_protocol


def test_command_accepts_parameters_as_cli_options(spark, feeds, target, capsys):
    protocol = make_protocol(
        7, march_time(1), name="Seven", category="Loans", chain_tvls={"A.b": 2.0}
    )
    feeds.deliver(PROTOCOL_SNAPSHOTS, [protocol])
    cli.main(
        ["chain_tvl_columns", feeds.path, "--keys", "A.b", "c", "--save", target], spark
    )
    assert_rows(spark.read.parquet(target).select("tvl_a_b", "tvl_c"), [(2.0, None)])

    cli.main(["protocol_lookup", feeds.path, "--protocol-id", "7"], spark)
    cli.main(
        ["segment_drilldown", feeds.path, "--segments", "category", "Loans"], spark
    )
    assert capsys.readouterr().out.count("Seven") == 2


def test_help_is_available_for_every_command(capsys):
    for args in [[], *([name] for name in cli.discover_commands())]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
    assert "Bring the Parquet warehouse up to date" in capsys.readouterr().out


def test_run_is_retried_at_most_five_times():
    attempts = []

    def succeed_on_attempt(attempt: int) -> str:
        attempts.append(attempt)
        if attempts.count(attempt) < attempt:
            raise ConnectionError
        return "done"

    assert run_with_retries(lambda: succeed_on_attempt(6), pause_seconds=0) == "done"
    with pytest.raises(ConnectionError):
        run_with_retries(lambda: succeed_on_attempt(7), pause_seconds=0)


def test_failed_parallel_action_does_not_cancel_others(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_checkpoints_are_written_to_shared_dir(spark):
    files = checkpoint(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_configured_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
