"""End-to-end tests for jobs and the CLI, from input files to published outputs."""

import json

import pytest

from skyledger.cli import main
from skyledger.sources.store import Store
from tests import helpers
from tests.helpers import NORTH, attack, day, link, noon, rows, weapon, write_tables

RUN_AT = noon(6)


@pytest.fixture
def raw_files(tmp_path):
    """Write synthetic raw files in the upstream source formats and return their directory."""
    geometry = {"type": "Polygon", "coordinates": [helpers.box(0, 0, 4, 4)]}
    boundary = {"properties": {"name": NORTH}, "geometry": geometry}
    files = {
        "raw_attacks.csv": (
            "time_start,model,launched,destroyed,affected region,source\n"
            + "2025-01-01 20:00,Drone-1,10,7,\"['north', 'south']\",s1\n" * 2
            + "2025-01-03,R-2,-3,,north,s2\n"
        ),
        "raw_incidents.csv": (
            "datetime,lon,lat,place_name,event_type,headline\n2025-01-01 10:00,1,1,Town,uav,Fire\n"
        ),
        "raw_alerts.csv": "region,started_at,finished_at\nnorth,2025-01-02 10:00,\n",
        "oblast_aliases.csv": f"alias,oblast\nnorth,{NORTH}\n",
        "boundaries.geojson": json.dumps(
            {"type": "FeatureCollection", "features": [boundary]}
        ),
    }
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for filename, content in files.items():
        (raw_dir / filename).write_text(content, encoding="utf-8")
    return str(raw_dir)


@pytest.fixture
def register(spark, tmp_path):
    return write_tables(
        tmp_path / "register",
        attacks=[attack(1, noon(1)), attack(2, noon(40))],
        attack_regions=[link(1, NORTH), link(2, NORTH)],
        weapons=[weapon(1, 5, 3)],
    )


@pytest.fixture
def command(spark, capsys):
    """Provide a CLI runner that checks the exit code and returns stdout, or stderr on failure."""

    def run_cli(command_line, status=0):
        assert main(command_line.split()) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


def test_query_command_accepts_options_and_writes_csv(register, tmp_path, command):
    period_args = "--period 2025-01-01 2025-01-10"
    command(
        f"query period_kpis --input {register} {period_args} --output {tmp_path}/k --format csv"
    )
    lines = [
        line
        for path in tmp_path.glob("k/*.csv")
        for line in path.read_text().splitlines()
    ]
    assert "custom,,10,1,,0,0.0,0,0.0,low" in lines

    sort_limit_args = "--order-by launched_reported --rows 1"
    stdout = command(f"query national_daily --input {register} {sort_limit_args}")
    assert "2025-02-09" in stdout and "2025-01-01" not in stdout
    stderr = command(f"query national_daily --input {register} {period_args}", status=1)
    assert "does not take: periods" in stderr


def test_stream_command_processes_landing_directory(spark, tmp_path, command):
    write_tables(tmp_path / "in", oblast_aliases=helpers.ALIASES)
    write_tables(
        tmp_path / "in" / "raw_alerts",
        raw_alerts=[helpers.alert("north", "2025-01-01")],
    )
    command(f"stream alert-daily --input {tmp_path}/in --output {tmp_path}/out")
    daily_df = Store(spark, tmp_path / "out").table("alert_oblast_daily")
    assert rows(daily_df) == [(day(1), NORTH, 1, 0)]
