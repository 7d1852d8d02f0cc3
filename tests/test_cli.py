"""Tests for the command-line interface."""

from datetime import date

import pytest

from feedgauge.cli import main
from feedgauge.sources.outputs import OUTBOX
from feedgauge.sources.warehouse import Warehouse
from tests.compare import get_single_row, to_sorted_tuples
from tests.tables import make_event


@pytest.fixture
def data_dir(tables):
    return tables.land(feed_actions=[make_event(1, "2030-01-05", exp_group=8)])


def test_options_are_passed_to_analysis(spark, data_dir, output):
    options = [
        "--period",
        "2030-01-01..2030-01-07",
        "--pairs",
        "8,9",
        "7,8",
        "--save",
        output,
    ]
    main(["linearized_likes", data_dir, *options])
    assert to_sorted_tuples(spark.read.parquet(output), "control", "control_ctr") == [
        (7, None),
        (8, 0.0),
    ]


def test_run_scheduled_runs_job_for_given_clock_time(spark, data_dir, output, capsys):
    job_args = ["--job", "feed_report_job", "--clock", "2030-01-06T11:00"]
    main(["run_scheduled", data_dir, "--output", output, *job_args])
    assert str(date(2030, 1, 5)) in capsys.readouterr().out
    text = get_single_row(Warehouse(spark, output).table(OUTBOX).read())["text"]
    assert (
        text
        == "Key metrics for 05/01/2030: DAU = 1, Likes = 0, Views = 1, CTR = 0.0000"
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_command"],
        ["user_ctr", "in", "--period", "soon"],
        ["feed_report_job", "in"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "stream_alerts" in capsys.readouterr().out
