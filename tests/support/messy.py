"""Generate a small random archive with many ties, nulls, duplicates, orphaned ids and malformed text.

All data is synthetic, including the corrupted files and crash messages.
"""

from itertools import product
from math import inf, nan
from random import Random

from tests.support.archives import at

RUN_IDS = range(-2, 34)
SPEC_IDS = range(1, 41)
FOLDERS = [
    "/farm/clay",
    "/farm/v1.2/sand",
    "/farm/old.uda.d",
    "/farm/émile",
    "/farm/clay/sub",
]
TIMES = [
    0.0,
    0.0005,
    0.001,
    0.0125,
    0.02,
    0.05,
    0.0625,
    0.13,
    0.14,
    0.2,
    0.20001,
    0.25,
    0.3,
    0.6,
    1.0,
    1.0005,
    1.2,
    12.0,
]
HEIGHTS = {
    "beam": [-0.3, -0.2, -0.1, -0.0],
    "column": [-1.0, -0.75, -0.7, -0.3, 0.0],
    "oedometer": [0.0, 0.1234565, 0.5, 0.5000005, 1.0],
    None: [0.25, 0.5],
}
NUMBERS = [
    "0",
    "0.05",
    ".4",
    "0.70",
    "3",
    "4e-3",
    "+1.",
    "-0",
    "-0.2",
    "0.2",
    "1.2",
    "1e2",
    "0.02",
    "12345678.5",
]
INVALID_NUMBERS = [
    "nan",
    "inf",
    "1e999",
    "0,5",
    "1e",
    "0x10",
    "1d",
    "soon",
    "١",
    "NaN",
    "1_0",
]
TAGS = [
    "density",
    "delt_max",
    "title",
    "filebase",
    "load_curve",
    "bulk_modulus",
    "artificial_damping_coeff",
    "time",
]
EDGE_CASE_TAGS = ["Density", "_odd__tag", "problem_spec", "Time", "hidden", "", None]
VALUES = [
    "1.5",
    "15",
    " 15 ",
    "[2, 9, 1]",
    "b & <w>",
    "Größe ½",
    "ﬁne  -- mesh\t2",
    "",
    "粘土",
    "a/../b",
    "x\r\ny",
    None,
]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = RandomDataGenerator(seed)
    runs = _runs(rng)
    tables = {
        "timesteps": [],
        "positions": [],
        "pressures": [],
        "stresses": [],
        "log_lines": [],
    }
    for run_id, setup in [(run[0], run[3]) for run in runs[1:]] + [(999, "beam")]:
        _add_snapshots(rng, run_id, setup, tables)
        tables["log_lines"] += _generate_log(rng, run_id)
    return {name: rng.with_repeats(rows) for name, rows in tables.items()} | {
        "runs": runs,
        "dumps": [_generate_dump(rng, dump_id) for dump_id in range(120)],
        "listings": [_generate_listing(rng, listing_id) for listing_id in range(90)],
        "specs": _generate_specs(rng),
        "sweeps": [_generate_sweep(rng, sweep_id) for sweep_id in range(160)],
        "plot_requests": [
            _generate_request(rng, request_id, runs) for request_id in range(200)
        ],
        "gauges": [_generate_gauge(rng, gauge_id) for gauge_id in range(9)],
    }


class RandomDataGenerator(Random):
    def mostly(self, default, *alternatives, share=0.15):
        return self.choice(alternatives) if self.random() < share else default

    def some(self, choices, max_count):
        return self.choices(choices, k=self.randint(0, max_count))

    def spoilt(self, value):
        return self.mostly(value, None, nan, inf, -inf, 57.5, share=0.015)

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def body(self, lines):
        newline = self.mostly("\n", "\r\n", "\r\r\n", share=0.3)
        return self.mostly(
            newline.join(lines) + self.mostly(newline, "", "\n\n", "\r", share=0.4),
            None,
            "",
            "\n",
            share=0.1,
        )


def _runs(rng):
    parent_ids = {
        3: 3,
        4: 5,
        5: 4,
        6: 4,
        7: 777,
        8: 7,
        9: 0,
        12: 9,
        15: 12,
        18: 15,
        21: 18,
        24: 999,
        10: 0,
        11: -2,
    }
    return [
        (
            run_id,
            rng.choice(FOLDERS),
            rng.mostly(
                f"r{run_id}.uda.000",
                "uda",
                "uda",
                "cuda",
                "a.UDA",
                "a.uda_bak",
                share=0.25,
            ),
            rng.mostly(["beam", "column", "oedometer"][run_id % 3], None, share=0.05),
            rng.mostly(rng.choice(SPEC_IDS), None, 555),
            parent_ids.get(run_id),
        )
        for run_id in RUN_IDS
    ]


def _add_snapshots(rng, run_id, setup, tables):
    coords = list(
        product(
            [0.0, 0.35, 0.45, 1.0] if setup == "beam" else [0.03, 0.08],
            HEIGHTS[setup],
            [0.0, 0.02],
        )
    )
    ids = [
        2**53 + offset for offset in Random(0).sample(range(len(coords)), len(coords))
    ]
    constant_pressure = rng.random() < 0.1
    for step, time in enumerate(
        rng.sample(TIMES, rng.mostly(len(TIMES) - 4, 1, 3, 6, share=0.3))
    ):
        tables["timesteps"] += [
            (run_id, 10 * step + duplicate_index, time)
            for duplicate_index in range(rng.mostly(1, 0, 2, 3, share=0.3))
        ]
        skipped_table = rng.mostly(None, "positions", "pressures")
        for particle_id, (x, y, z) in zip(ids, coords):
            deflection = (
                rng.choice([0.0, 0.0, 0.05, 0.125, rng.random() / 9])
                if time > 0.001
                else 0.0
            )
            pressure = rng.choice(
                [
                    0.0,
                    -0.0,
                    -5000.0,
                    -10000.0,
                    20000.0,
                    -25000.0,
                    rng.uniform(-3e4, 3e4),
                ]
            )
            values = {
                "positions": [x - deflection / 4, y - deflection, z],
                "pressures": [0.0 if constant_pressure else pressure],
                "stresses": [rng.uniform(-9e3, 9e3) for _ in range(9)],
            }
            for table, row in values.items():
                if (
                    table != skipped_table
                    and rng.random() > 0.02
                    and (table != "stresses" or run_id % 2)
                ):
                    patch, matl = rng.mostly(
                        (0, 0), (1, 0), (0, -1), (-1, -1), share=0.03
                    )
                    tables[table].append(
                        (run_id, time, patch, matl, particle_id, *map(rng.spoilt, row))
                    )


def _generate_log(rng, run_id):
    edge_case_messages = [
        None,
        "",
        "WARNING slow",
        " FATAL",
        "Time=3e",
        "time=1",
        "Time=1e999",
        "Time=007",
        "Time=0.5 Time=2e-",
        "Time=.5",
    ]
    lines, line_no, elapsed = [], -3, 0.0
    for _ in range(rng.mostly(40, 0, 1, 4)):
        line_no += rng.mostly(1, 2, 64, 70_000, share=0.3)
        elapsed += rng.choice([0, 0.25, 60, 900, 1800, 1800.000001, 5000, -700])
        message = rng.mostly(
            f"Step Time=0 Time={rng.choice(TIMES)} dt=1", *edge_case_messages, share=0.4
        )
        lines.append((run_id, line_no, rng.mostly(at(elapsed), None), message))
    final_messages = (
        rng.some(["Run complete", "Run complete", "FATAL error", "Run complete "], 2)
        if lines
        else []
    )
    return lines + [
        (run_id, line_no + 1 + i, at(elapsed), message)
        for i, message in enumerate(final_messages)
    ]


def _generate_dump(rng, dump_id):
    var_name = rng.choice(
        [
            "p.x",
            "p.x",
            "p.porepressure",
            "p.porepressure",
            "p.stress",
            "p.volume",
            "p/odd=1",
            "",
        ]
    )
    lines = [rng.mostly("Reading archive", "0.5 0 0 1 2", ""), "Values"]
    for _ in range(rng.randint(0, 14)):
        fields = [
            rng.mostly(
                rng.choice(["0.05", "5.0e-02", "0.2", "0", "-0.0"]),
                *INVALID_NUMBERS,
                share=0.05,
            ),
            rng.mostly("0", "+0", "1", "2147483648", "1.0", share=0.1),
            "0",
            rng.mostly(
                str(2**53 + rng.randint(0, 4)),
                str(2**63),
                str(-(2**63)),
                "1e3",
                share=0.05,
            ),
        ]
        n_values = {"p.x": 3, "p.stress": 9}.get(var_name, 1) + rng.mostly(
            0, -1, 1, share=0.1
        )
        fields += [
            rng.mostly(
                rng.choice(NUMBERS),
                "-nan",
                "+inf",
                "-inf",
                *INVALID_NUMBERS,
                share=0.08,
            )
            for _ in range(n_values)
        ]
        line = rng.mostly("", " ", "\t") + rng.mostly(
            " ", "\t", "   ", " \r", "\f", share=0.3
        ).join(fields)
        lines.append(rng.mostly(line, "", " \t", 'WARNING "cut"', line[:9]))
    return (
        dump_id,
        rng.randint(0, 3),
        var_name,
        rng.randint(0, 3),
        at(rng.randint(0, 3)),
        rng.body(lines),
    )


def _generate_listing(rng, listing_id):
    entries = [
        f"{rng.mostly(10 * step, 2**31, '007', '-5')}: {rng.choice(NUMBERS[:8] + INVALID_NUMBERS[:4])}"
        for step in range(9)
    ]
    entries += ["At 12: 30: 1", "  20:  0.25 ", "30:0.5", "40: ", "50: 0.5 "]
    variables = [
        "p.x: ParticleVariable<Point>",
        "  p.x: NCVariable<a<b>>",
        "g.mass: NCVariable<double>",
        "P.X: NCVariable<a>",
    ]
    variables += [
        "temp.a b: ParticleVariable<>",
        "p.porepressure: ParticleVariable<double",
        "p. : NCVariable<\r>",
    ]
    kind = rng.mostly(rng.choice(["timesteps", "variables"]), "other")
    run_id = rng.choice(RUN_IDS)
    listed_at = at(rng.randint(0, 2))
    return (
        listing_id,
        run_id,
        kind,
        listed_at,
        rng.body(rng.some(entries + variables, 16)),
    )


def _generate_specs(rng):
    specs = []
    for spec_id in SPEC_IDS:
        # Some specs share a seed, so they differ only in their names and encoding.
        text = _generate_spec_text(
            RandomDataGenerator(rng.mostly(rng.random(), 1, 2, share=0.3)),
            rng.choice(["Côte 1", "base", " a&amp;b "]),
        )
        encoding = rng.choice(["UTF-8", "iso-8859-1"])
        content = f"<?xml version='1.0' encoding='{encoding}'?>\n{text}".encode(
            encoding
        )
        content = rng.mostly(
            content,
            text.encode(),
            b"\xef\xbb\xbf" + text.encode(),
            content.replace(b"\n", b"\r\n"),
            share=0.4,
        )
        content = rng.mostly(
            content,
            None,
            b"",
            content[:200],
            b"notes",
            text.encode("utf-16"),
            b"<a>\xe9</a>",
        )
        file_name = rng.choice(
            ["a", "b", "a-v1", "é", "Z.ups", "\U0001f600", "Ａ"]
        ) + rng.mostly(".ups", ".UPS", ".ups~")
        specs.append((spec_id, rng.choice(FOLDERS), file_name, at(), content))
    return specs


def _generate_spec_text(rng, title):
    def make_element(tag, *values):
        value = rng.mostly(rng.choice(values), "stiff", "0", "-1", "", share=0.06)
        variants = (
            f" {value}\n",
            f"<![CDATA[{value}]]>",
            f"{value[:1]}<!-- split -->{value[1:]}",
            f"<unit/>{value}",
        )
        return rng.mostly(
            f"<{tag}>{rng.mostly(value, *variants)}</{tag}>\n",
            "",
            f"<{tag}/>",
            share=0.05,
        )

    def make_material():
        moduli = make_element(
            "bulk_modulus", "5e6", "5000000", "3.3e6", "90"
        ) + make_element("shear_modulus", "4e6", "1.5e6")
        model = f"<constitutive_model {rng.choice(['type=%r' % 'elastic', 'v=%r type=%r' % ('1', 'clay')])}>{moduli}"
        model = rng.mostly(model + "</constitutive_model>", "<constitutive_model/>", "")
        soil = make_element("density", "1600", "2000", "1750.5") + make_element(
            "permeability", "1e-3", ".002"
        )
        return f"<material>{soil}{model}</material>"

    def make_load_curve():
        points = [
            make_element("time", "0", "0.05", "0.25", "1")
            + make_element("load", "0", "-1e4", "5e4")
            for _ in range(rng.randint(1, 4))
        ]
        points_xml = "".join(f"<time_point>{point}</time_point>" for point in points)
        return f"<load_curve><id>1</id>{points_xml}</load_curve>"

    def make_time_settings():
        max_time = make_element("maxTime", "1.2", "0.8", "40")
        max_step = make_element("delt_max", "1e-4", "0.002")
        return f"<Time>{max_time}{max_step}{make_element('delt_min', '2e-9')}</Time>"

    save_elements = [
        '<save label="p.x"/>',
        "<save label='p.porepressure'/>",
        '<save label=" g.mass"/>',
        "<save/>",
        "<!-- <save label='p.a'/> -->",
    ]
    parts = [
        rng.mostly(f"<Meta><title>{title}</title></Meta>", ""),
        "<!-- <hidden>1</hidden> -->",
        make_time_settings(),
        make_element("max_Timesteps", "5000", "1e3", str(2**63)),
        f"<DataArchiver>{make_element('filebase', 'out.uda')}{''.join(rng.some(save_elements, 5))}</DataArchiver>",
        make_element("artificial_damping_coeff", "0", "0.5", "2"),
        *(make_material() for _ in range(rng.mostly(1, 0, 2, 3, share=0.4))),
        *(make_load_curve() for _ in range(rng.mostly(1, 0, 2, 2, share=0.4))),
        make_element(
            "resolution",
            "[3, 14, 1]",
            "[3,7,1]",
            "[ 3 , 28 , 1 ]",
            "[3, 7, 1]",
            "[0, 5, 1]",
            "[1, 2147483648, 1]",
        ),
        "<lab:note lab:by=' me '>&#233;</lab:note>",
    ]
    return "<problem_spec>" + "\n".join(parts) + "</problem_spec>"


def _generate_sweep(rng, sweep_id):
    tags = rng.sample(TAGS + rng.sample(EDGE_CASE_TAGS, 2), rng.randint(0, 4))
    settings = [
        (tag, rng.mostly(rng.some(VALUES, 4), None, share=0.05)) for tag in tags
    ]
    points = rng.some(
        [("0", "0"), (" 0.5 ", "-1e4"), ("<1>", ""), (None, "1"), None], 4
    )
    params = rng.some(
        [
            ("kappa", " 0.05"),
            ("kappa", "a&b"),
            ("phi", ""),
            (None, "1"),
            ("psi", None),
            None,
        ],
        4,
    )
    material = rng.mostly('cam "clay"', None), rng.mostly(params, None)
    return (
        sweep_id,
        rng.mostly(rng.choice(SPEC_IDS), 555, share=0.05),
        rng.choice([None, None, None, "study", "", "../up"]),
        rng.mostly(settings, None, [None, *settings] if None not in tags else settings),
        rng.choice([None, points]),
        rng.choice([None, material]),
    )


def _generate_request(rng, request_id, runs):
    def make_path():
        _, folder, name, *_ = rng.choice(runs)
        return rng.mostly(
            f"{folder}/{name}" + rng.mostly("", "/"),
            folder,
            folder + "/",
            folder + "//",
            "/gone",
            None,
        )

    recipes = [
        "consolidation",
        "consolidation_time",
        "porepressure_momentum",
        "beam.deflection",
        "beam.contour",
    ]
    times = [rng.mostly(number, *INVALID_NUMBERS) for number in rng.some(NUMBERS, 6)]
    return (
        request_id,
        rng.mostly(rng.choice(recipes), "Consolidation", None),
        rng.mostly(
            [make_path() for _ in range(rng.randint(1, 3))], None, [], [make_path()] * 2
        ),
        rng.choice([True, True, False, None]),
        rng.choice(["std", "", None, "fig.pdf"]),
        rng.mostly(
            rng.mostly("", " ") + rng.choice([" ", "\t ", "\r\n"]).join(times), None
        ),
        rng.mostly(None, -1, 0, 1, 2, 5, 2**31 - 1, share=0.4),
        rng.mostly(None, -1, 0, 1, 3, 5, 100, share=0.3),
        rng.mostly(rng.some([None, -4, 0, 1, 2, 3, 5, 8, 13, 2**31 - 1], 3), None),
    )


def _generate_gauge(rng, gauge_id):
    readings = [
        (rng.mostly(rng.choice(TIMES + [0.1, 0.7, 99.0]), None, nan), rng.spoilt(-4e3))
        for _ in range(12)
    ]
    readings = rng.mostly([*readings, None, (0.0, 0.0), (-0.0, -0.0)], None, [])
    return (
        gauge_id,
        ["beam", "column", "oedometer"][gauge_id % 3],
        0.4,
        rng.choice([-0.15, 0.5, -0.9]),
        0.01,
        readings,
    )
