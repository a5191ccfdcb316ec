"""Tests for the command-line interface."""

import inspect

import pytest

from playlake import cli
from playlake.queries import get_all_queries
from tests.support import rows


def test_refreshed_table_can_be_shown(spark, landing, output, capsys):
    landing.played(1, ("A", "Star Forge", "PT1H"))
    cli.main(
        [
            "refresh",
            landing.deliver(),
            output,
            "--strict",
            "--tables",
            "ps_played_titles",
        ]
    )
    cli.main(["show", output])
    assert f"ps_played_titles {output}/ps_played_titles/" in capsys.readouterr().out
    cli.main(["show", output, "ps_played_titles"])
    assert "Star Forge" in capsys.readouterr().out


def test_query_result_can_be_saved(spark, landing, output):
    landing.owned(1, (10, "A", 5, 0))
    cli.main(["query", "owned_games", landing.deliver(), "--save", output])
    assert rows(spark.read.parquet(output)) == [(1, 10, "A", 5.0, 0)]


def test_every_query_is_listed_with_description(capsys):
    cli.main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys()


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_usage_lists_every_required_parameter(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command])
    _, *parameters = inspect.signature(cli.COMMANDS[command]).parameters.values()
    required = ", ".join(p.name for p in parameters if p.default is p.empty)
    assert capsys.readouterr().err.endswith(f"required: {required}\n")
