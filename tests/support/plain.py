"""Pure-Python, row-by-row archive reader, used as a reference implementation for jobs that involve XML."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

from tests.support.archives import read_rows

WHITESPACE = " \t\r\n"


def number(text: str | None) -> float | None:
    if text is not None and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def all_finite(*values: float | None) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def consolidation(time_factor: float, depth: float) -> float:
    odd_numbers = enumerate(range(1, 50, 2))
    return sum(
        4
        / math.pi
        * (-1) ** j
        / n
        * math.cos(n * math.pi * depth / 2)
        * math.exp(-((n * math.pi) ** 2) * time_factor / 4)
        for j, n in odd_numbers
    )


class Node:
    """An element of a DOM tree."""

    def __init__(self, element, path=None):
        self.tag = element.tagName
        self.path = path or f"/{self.tag}[1]"
        self.attributes = dict(element.attributes.items())
        texts = [
            node.data
            for node in element.childNodes
            if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
        ]
        self.value = "".join(texts).strip(WHITESPACE)
        self.children = []
        for node in element.childNodes:
            if node.nodeType == node.ELEMENT_NODE:
                self.children.append(
                    Node(
                        node,
                        f"{self.path}/{node.tagName}[{len(self.named(node.tagName)) + 1}]",
                    )
                )

    def named(self, tag):
        return [child for child in self.children if child.tag == tag]

    def child_value(self, tag):
        return next((child.value for child in self.named(tag)), None)

    def walk(self):
        return [self, *(node for child in self.children for node in child.walk())]

    def all(self, tag):
        return [node for node in self.walk()[1:] if node.tag == tag]

    def first(self, tag):
        return next(iter(self.all(tag)), None)

    def text(self, tag):
        return self.first(tag) and self.first(tag).value

    def positive(self, tag):
        value = number(self.text(tag))
        return value if value is not None and value > 0 else None

    def outline(self, ignored_tags=()):
        """Return the tag, attributes, value and children as nested tuples, ignoring formatting."""
        value = None if self.tag in ignored_tags else self.value
        return (
            self.tag,
            tuple(sorted(self.attributes.items())),
            value,
            tuple(child.outline(ignored_tags) for child in self.children),
        )


def parse(content: bytes | str | None) -> Node | None:
    """Return the root of an XML document, or None if it cannot be decoded or parsed."""
    try:
        if not isinstance(content, str):
            content = (content or b"").decode(
                "latin-1"
                if re.match(rb"(?i)<\?xml[^>]*iso-8859-1", content or b"")
                else "utf-8"
            )
        return Node(expatbuilder.parseString(content, namespaces=False).documentElement)
    except (ExpatError, UnicodeDecodeError):
        return None


@cache
def specs(archive: str) -> dict:
    """Return the specs keyed by id, each with its XML `root` (None if parsing fails)."""
    rows = read_rows(archive, "specs")
    for spec in rows:
        spec.root = parse(spec.xml_bytes)
    return {spec.spec_id: spec for spec in rows}


def input_files(archive: str) -> list:
    return [spec for spec in specs(archive).values() if spec.file_name.endswith(".ups")]


@cache
def runs(archive: str) -> dict:
    """Return the runs keyed by id, each with its spec's XML `root` (None if unavailable)."""
    rows = read_rows(archive, "runs")
    for run in rows:
        run.root = (
            specs(archive)[run.spec_id].root if run.spec_id in specs(archive) else None
        )
    return {run.run_id: run for run in rows}


@cache
def by_run(archive: str, table: str) -> dict:
    """Deduplicate a table's rows and group them by run id."""
    distinct_rows = {repr(row): row for row in read_rows(archive, table)}
    return group_by(distinct_rows.values(), lambda row: row.run_id)


def join_positions_and_pressures(archive: str, run_id: int) -> list:
    """Inner join a run's positions and pressures into (position row, pore pressure) pairs."""

    def join_key(row):
        return row.sim_time, row.patch, row.matl, row.particle_id

    pressures = {
        join_key(row): row.pore_pressure for row in by_run(archive, "pressures")[run_id]
    }
    return [
        (row, pressures[join_key(row)])
        for row in by_run(archive, "positions")[run_id]
        if join_key(row) in pressures
    ]


def plausible_column_points(
    archive: str, run_id: int
) -> list[tuple[float, float, float]]:
    """Return (time, depth, normalised pressure) for a soil column's particles, excluding diverged values."""
    return [
        (row.sim_time, row.y + 1, pressure / -1e4)
        for row, pressure in join_positions_and_pressures(archive, run_id)
        if all_finite(row.y, pressure)
        and row.sim_time > 0
        and -1 <= row.y <= 0
        and -15000 <= pressure <= 5000
    ]


def time_at_or_after(archive: str, run_id: int, target: float) -> float | None:
    return min(
        (
            row.sim_time
            for row in by_run(archive, "timesteps")[run_id]
            if row.sim_time >= target
        ),
        default=None,
    )


def parse_last_progress_value(message: str | None) -> float | None:
    matches = re.findall(
        r"Time=((0|[1-9]\d*)(\.\d+)?([eE][+-]?\d*)?)", message or "", re.ASCII
    )
    return next(
        (
            number(match[0])
            for match in reversed(matches)
            if number(match[0]) is not None
        ),
        None,
    )
