"""Helpers for writing and reading archives without Spark."""

from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
REAL = pa.float64()
TEXT = pa.string()
MOMENT = pa.timestamp("us", "UTC")
PARTICLE_FIELDS = {
    "run_id": LONG,
    "sim_time": REAL,
    "patch": INT,
    "matl": INT,
    "particle_id": LONG,
}
POSITION_FIELDS = {"x": REAL, "y": REAL, "z": REAL}


def _list_of_structs(**fields: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct(fields))


COLUMNS = {
    "runs": dict(
        run_id=LONG,
        folder=TEXT,
        dir_name=TEXT,
        setup=TEXT,
        spec_id=LONG,
        init_run_id=LONG,
        started_at=MOMENT,
    ),
    "timesteps": dict(run_id=LONG, timestep=INT, sim_time=REAL),
    "positions": PARTICLE_FIELDS | POSITION_FIELDS,
    "pressures": PARTICLE_FIELDS | {"pore_pressure": REAL},
    "stresses": PARTICLE_FIELDS
    | {f"sigma{row}{column}": REAL for row in "123" for column in "123"},
    "dumps": dict(
        dump_id=LONG,
        run_id=LONG,
        var_name=TEXT,
        timestep=INT,
        extracted_at=MOMENT,
        body=TEXT,
    ),
    "listings": dict(
        listing_id=LONG, run_id=LONG, kind=TEXT, listed_at=MOMENT, body=TEXT
    ),
    "log_lines": dict(run_id=LONG, line_no=LONG, logged_at=MOMENT, message=TEXT),
    "specs": dict(
        spec_id=LONG,
        folder=TEXT,
        file_name=TEXT,
        modified_at=MOMENT,
        xml_bytes=pa.binary(),
    ),
    "sweeps": dict(
        sweep_id=LONG,
        spec_id=LONG,
        combine_dir=TEXT,
        settings=_list_of_structs(tag=TEXT, vals=pa.list_(TEXT)),
        load_curve=_list_of_structs(at_time=TEXT, load_value=TEXT),
        material=pa.struct(
            {"model_type": TEXT, "params": _list_of_structs(param=TEXT, val=TEXT)}
        ),
    ),
    "plot_requests": dict(
        request_id=LONG,
        recipe=TEXT,
        paths=pa.list_(TEXT),
        do_compare=pa.bool_(),
        out_name=TEXT,
        time_list=TEXT,
        every_n=INT,
        n_samples=INT,
        step_range=pa.list_(INT),
    ),
    "gauges": dict(
        gauge_id=LONG,
        setup=TEXT,
        **POSITION_FIELDS,
        readings=_list_of_structs(at_time=REAL, pressure=REAL),
    ),
}


def at(seconds: float = 0) -> datetime:
    """Return the timestamp `seconds` after midnight UTC on a fixed base date."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def write_archive(folder: Path, **tables: list[tuple]) -> str:
    """Append a Parquet file to each given table and create missing tables empty. Short rows are padded with nulls."""
    for name, columns in COLUMNS.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                [dict(zip(columns, row)) for row in tables.get(name, [])],
                pa.schema(columns),
            )
            pq.write_table(
                arrow_table,
                table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
            )
    return str(folder)


def read_rows(archive: str, name: str) -> list[SimpleNamespace]:
    """Read all rows from one archive table."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{archive}/{name}.parquet").to_pylist()
    ]


def make_small_run(
    run_id: int, setup: str, times=(0.0, 0.1), pressure: float = -5000.0
) -> dict[str, list[tuple]]:
    """Build the tables for a complete run with two sections of three particles, each moving down at 0.1 m/s."""
    particles = [
        (10 * section + level, section / 4, -0.05 - level / 10)
        for section in (1, 2)
        for level in range(3)
    ]
    return {
        "runs": [(run_id, "/farm", f"run{run_id}.uda", setup)],
        "timesteps": [(run_id, step, time) for step, time in enumerate(times)],
        "positions": [
            (run_id, time, 0, 0, particle_id, x, y - time / 10, 0.0)
            for time in times
            for particle_id, x, y in particles
        ],
        "pressures": [
            (run_id, time, 0, 0, particle_id, pressure)
            for time in times
            for particle_id, _, _ in particles
        ],
    }
