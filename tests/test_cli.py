"""Smoke tests checking that CLI commands run and write to the given output path."""

from __future__ import annotations

import pytest

from skywake import cli
from skywake.catalog import OUTPUT_READERS, discover_queries
from tests.overlap import overlapping

_STREAM_ARGS = "--sink {out} --checkpoint {out}-checkpoint --drain --source {tables}/"
_BATCH_ARGS = "--sink {out} --source {tables}/"
_COMMITS_REPORT_ARGS = " --commits {tables}/offset_commits.parquet --output {out}"
COMMAND_LINES = {
    "velocity": _STREAM_ARGS
    + "position_messages.parquet --scope delivery --width-ms 60000",
    "nearest": _STREAM_ARGS + "velocity_messages.parquet --neighbours 2",
    "address": _STREAM_ARGS + "neighbour_messages.parquet --retries 1",
    "chain": "--folder {out} --drain --source {tables}/position_messages.parquet",
    "closed-seconds": _STREAM_ARGS + "position_messages.parquet --delay-ms 5000",
    "merge-untimely": _BATCH_ARGS
    + "position_messages.parquet --checkpoint {out}-checkpoint",
    "archive": _STREAM_ARGS + "position_messages.parquet --quarantine {out}-quarantine",
    "deduplicate": _STREAM_ARGS + "position_messages.parquet",
    "proximity-alerts": _STREAM_ARGS + "position_messages.parquet --radius 0.01",
    "preview": _STREAM_ARGS + "neighbour_messages.parquet",
    "closed-minutes": _STREAM_ARGS + "plane_positions.parquet",
    "sliding-velocity": _STREAM_ARGS + "plane_positions.parquet --files-per-batch 1",
    "plane-states": _STREAM_ARGS + "plane_positions.parquet",
    "address-visits": _STREAM_ARGS
    + "plane_positions.parquet --cells {tables}/geocode_cells.parquet",
    "signal-loss": _STREAM_ARGS + "plane_positions.parquet",
    "backfill": _BATCH_ARGS + "plane_positions.parquet --dates 2025-03-01 2025-03-02",
    "merge-late": _BATCH_ARGS + "plane_positions.parquet",
    "resume": _BATCH_ARGS
    + "neighbour_messages.parquet --commits {tables}/offset_commits.parquet",
    "lag": "--source {tables}/neighbour_messages.parquet" + _COMMITS_REPORT_ARGS,
    "expire": "--source {out}-topic" + _COMMITS_REPORT_ARGS,
    "repair-ghosts": _BATCH_ARGS + "plane_positions.parquet",
    "geocode": _BATCH_ARGS + "plane_positions.parquet",
    "cache-answers": _BATCH_ARGS + "geocode_calls.parquet",
    "decode": _BATCH_ARGS + "neighbour_messages.parquet",
    "republish": _BATCH_ARGS + "plane_positions.parquet",
    "report": "--name velocity_rollup --tables {tables} --output {out}",
}
# Prerequisites for commands that modify another command's output.
SETUP_COMMANDS = {
    "merge-untimely": f"closed-seconds {_STREAM_ARGS}position_messages.parquet",
    "expire": "republish --sink {out}-topic --source {tables}/plane_positions.parquet",
}
# Subdirectory of the main table for commands that write several tables.
MAIN_TABLES = {
    "chain": "address/output",
    "backfill": "events",
    "merge-late": "merges",
    "repair-ghosts": "positions",
    "resume": "events",
    "geocode": "positions",
}
EXPORTED_AS = {"velocity": "messages", "backfill": "history", "cache-answers": "cache"}
EXPORTED_AS |= {kind: kind for kind in OUTPUT_READERS if kind in COMMAND_LINES}


@pytest.fixture(scope="module")
def outputs(request, spark, awkward_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("commands")

    def run_command(command: str):
        lines = SETUP_COMMANDS.get(command), f"{command} {COMMAND_LINES[command]}"
        for line in filter(None, lines):
            cli.main(
                [
                    arg.format(tables=awkward_tables, out=root / command)
                    for arg in line.split()
                ]
            )
        if command in EXPORTED_AS:
            source, sink = (str(root / name) for name in (command, f"{command}-export"))
            cli.main(
                [
                    "export",
                    "--kind",
                    EXPORTED_AS[command],
                    "--source",
                    source,
                    "--sink",
                    sink,
                ]
            )
        return root / command / MAIN_TABLES.get(command, ""), root / f"{command}-export"

    with overlapping(request, "command", run_command) as futures:
        yield futures


@pytest.mark.parametrize("command", COMMAND_LINES)
def test_command_writes_readable_parquet(spark, outputs, command):
    output_path, export_path = map(str, outputs[command].result())
    assert not spark.read.parquet(output_path).isEmpty()
    assert command not in EXPORTED_AS or not spark.read.parquet(export_path).isEmpty()


def test_all_commands_are_covered_unless_they_require_a_broker():
    assert cli.COMMANDS.keys() - COMMAND_LINES.keys() - {"list", "export"} == {
        "broker-chain"
    }
    assert set(EXPORTED_AS.values()) == set(OUTPUT_READERS)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_queries())


@pytest.mark.parametrize(
    "line", ["", "velocity --source in", "report --name none --tables in"]
)
def test_rejects_invalid_arguments(spark, line):
    with pytest.raises(SystemExit):
        cli.main(line.split())


def test_rejects_source_missing_required_columns(spark, awkward_tables, tmp_path):
    source = f"{awkward_tables}/position_messages.parquet"
    with pytest.raises(ValueError, match="lacks position_id, plane_id"):
        cli.main(["merge-late", "--source", source, "--sink", str(tmp_path)])
