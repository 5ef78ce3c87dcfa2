"""Tests for the CLI commands, from raw file ingestion to the dashboard."""

import inspect

import pytest

from advertmill import cli
from advertmill.queries import loads
from advertmill.sources.dictionaries import write_dictionary_folder
from advertmill.sources.files import input_path, read_input

SEPARATELY_TESTED_COMMANDS = (
    cli.query,
    cli.import_tables,
    cli.refresh_from_api,
    cli.sync_to_database,
)
SINGLE_STEP_COMMANDS = [
    command for command in cli.COMMANDS if command not in SEPARATELY_TESTED_COMMANDS
]


@pytest.fixture(scope="module")
def keywords(tmp_path_factory, dictionaries):
    dictionary_dir = str(tmp_path_factory.mktemp("keywords"))
    write_dictionary_folder(dictionaries.entries, dictionary_dir)
    return dictionary_dir


@pytest.mark.parametrize(
    "command", SINGLE_STEP_COMMANDS, ids=lambda command: command.__name__
)
def test_command_runs(spark, tmp_path, odd_folder, keywords, command):
    parameters = inspect.signature(command).parameters
    streaming_table = "raw_adverts" if "dictionaries" in parameters else "responses"
    option_values = {
        "responses": input_path(odd_folder, "responses"),
        "raw_adverts": input_path(odd_folder, "raw_adverts"),
        "landing_path": f"{odd_folder}/{streaming_table}.*",
        "dictionaries": keywords,
        "dictionary_path": keywords,
        "table": "rejects",
    }
    for name in ("exports", "folder"):
        (tmp_path / name).mkdir()
    if command is cli.process_snapshots:
        raw_adverts_df = read_input(spark, odd_folder, "raw_adverts")
        cli.write_daily_snapshots(raw_adverts_df, tmp_path / "snapshots")
    cli_args = [
        f"--{name.replace('_', '-')}={option_values.get(name, tmp_path / name)}"
        for name, parameter in parameters.items()
        if name != "spark" and parameter.default is parameter.empty
    ]
    cli.main([command.__name__.replace("_", "-"), *cli_args])


def test_query_command_prints_named_query_result(spark, odd_folder, capsys):
    cli.main(["query", "--name", "qualification_mix", "--data", odd_folder])
    assert "Higher Degree" in capsys.readouterr().out


def test_reports_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["process-full", "--store", "somewhere"])
    assert "--dictionaries" in capsys.readouterr().err
