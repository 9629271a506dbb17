"""Schemas and key columns for the archive tables."""

SNAPSHOT_KEY = ["run_id", "sim_time"]
PARTICLE_KEY = ["run_id", "particle_id"]
# Deduplication key within a single particle table.
PARTICLE_STATE_KEY = [*SNAPSHOT_KEY, "particle_id"]
# Join key for matching the same particle across particle tables.
PARTICLE_JOIN_KEY = [*PARTICLE_STATE_KEY, "patch", "matl"]
# Plots query a few simulation times across many runs. This sort order lets their scans skip all other times.
STORAGE_ORDER = ["sim_time", "run_id", "particle_id"]

# The laboratory experiments that runs simulate.
SETUPS = ("beam", "column", "oedometer")

AXES = ["x", "y", "z"]
STRESS_COMPONENTS = [f"sigma{row}{column}" for row in "123" for column in "123"]

_PARTICLE_COLUMNS = (
    "run_id bigint, sim_time double, patch int, matl int, particle_id bigint"
)

SCHEMAS = {
    "runs": """run_id bigint, folder string, dir_name string, setup string, spec_id bigint,
        init_run_id bigint, started_at timestamp""",
    "timesteps": "run_id bigint, timestep int, sim_time double",
    "positions": f"{_PARTICLE_COLUMNS}, x double, y double, z double",
    "pressures": f"{_PARTICLE_COLUMNS}, pore_pressure double",
    "stresses": f"{_PARTICLE_COLUMNS}, "
    + ", ".join(f"{name} double" for name in STRESS_COMPONENTS),
    "dumps": "dump_id bigint, run_id bigint, var_name string, timestep int, extracted_at timestamp, body string",
    "listings": "listing_id bigint, run_id bigint, kind string, listed_at timestamp, body string",
    "log_lines": "run_id bigint, line_no bigint, logged_at timestamp, message string",
    "specs": "spec_id bigint, folder string, file_name string, modified_at timestamp, xml_bytes binary",
    "sweeps": """sweep_id bigint, spec_id bigint, combine_dir string,
        settings array<struct<tag: string, vals: array<string>>>,
        load_curve array<struct<at_time: string, load_value: string>>,
        material struct<model_type: string, params: array<struct<param: string, val: string>>>""",
    "plot_requests": """request_id bigint, recipe string, paths array<string>, do_compare boolean,
        out_name string, time_list string, every_n int, n_samples int, step_range array<int>""",
    "gauges": """gauge_id bigint, setup string, x double, y double, z double,
        readings array<struct<at_time: double, pressure: double>>""",
}
