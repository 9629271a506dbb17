"""Test jobs that join logs and timestep indexes with specs against pure-Python reference results."""

from siltworks.plans.runs.planning import suite_resume_plan
from siltworks.streaming.logs import run_progress_stream
from tests.support import plain
from tests.support.comparison import assert_same_rows


def get_run_log(archive, run_id):
    return sorted(
        plain.by_run(archive, "log_lines")[run_id], key=lambda line: line.line_no
    )


def parse_progress_lines(lines):
    return [
        (line, plain.parse_last_progress_value(line.message))
        for line in lines
        if plain.parse_last_progress_value(line.message) is not None
    ]


def end_time(archive, run_id):
    run = plain.runs(archive).get(run_id)
    return run and run.root and run.root.positive("maxTime")


def test_progress_stream_uses_latest_progress_line(spark, archive):
    expected = []
    for run_id in list(plain.by_run(archive, "log_lines")):
        for line, sim_time in parse_progress_lines(get_run_log(archive, run_id))[-1:]:
            max_time = end_time(archive, run_id)
            expected.append(
                (
                    run_id,
                    line.line_no,
                    sim_time,
                    max_time,
                    max_time and round(sim_time / max_time * 100, 1),
                )
            )
    assert_same_rows(run_progress_stream(spark, archive), expected, tolerance=0)


def test_resume_plan_selects_run_with_latest_sim_time_per_spec(spark, archive):
    expected = []
    for spec in plain.input_files(archive):
        timesteps = [
            (row.sim_time, row.run_id, row.timestep)
            for run in plain.runs(archive).values()
            if run.spec_id == spec.spec_id
            for row in plain.by_run(archive, "timesteps")[run.run_id]
        ]
        sim_time, run_id, timestep = max(timesteps, default=(None, None, None))
        max_time = spec.root and spec.root.positive("maxTime")
        next_step = (
            "fix_spec"
            if not max_time
            else (
                "start"
                if not timesteps
                else "done" if sim_time >= max_time else "resume"
            )
        )
        expected.append((spec.spec_id, max_time, run_id, sim_time, timestep, next_step))
    assert_same_rows(suite_resume_plan(spark, archive), expected)
