"""Read YAML settings files as `sweeps`. Requires the optional PyYAML dependency on the executors.

A suite specifies its directory under `combine` and lists the values for each tag:

    combine: softer
    shear_modulus: [2e6, 3e6]
    load_curve:
      middle_time: [0.1, 0.2]

A single edit specifies one value per tag and may include a full load curve or material model:

    title: Soft clay
    load_curve:
      - {time: 0, load: 0}
      - {time: 0.5, load: -8000}
    material_model: !material
      type: elastic
      bulk_modulus: 4e6
"""

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from siltworks.schema import SCHEMAS
from siltworks.sources.tree import FileTree


def read_settings_files(spark: SparkSession, path: str, spec_id: int) -> DataFrame:
    """Read one settings file, or the YAML files in a directory, as sweeps over the spec `spec_id`."""
    tree = FileTree(spark, path)
    files = tree.with_content(
        tree.files(recursive=False).filter(F.col("path").rlike(r"\.ya?ml\z"))
    )
    sweeps = files.select(
        "path",
        F.from_json(_as_json("path", "content"), SCHEMAS["sweeps"]).alias("sweep"),
    )
    id_columns = {
        "sweep_id": F.xxhash64("path").bitwiseAND(2**63 - 1),
        "spec_id": F.lit(spec_id).cast("bigint"),
    }
    return sweeps.select("path", "sweep.*").withColumns(id_columns).drop("path")


@F.udf(returnType=StringType(), useArrow=True)
def _as_json(path: str, content: bytes) -> str:
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "Reading settings files needs PyYAML; install siltworks[yaml]."
        ) from error

    try:
        # BaseLoader only constructs strings, lists and dicts, regardless of the file's YAML tags.
        return json.dumps(_as_sweep(yaml.load(bytes(content), yaml.BaseLoader) or {}))
    except (yaml.YAMLError, AttributeError, KeyError, TypeError) as error:
        raise ValueError(f"{path} is not a valid settings file: {error}") from error


def _as_sweep(settings: dict) -> dict:
    sweep = {"combine_dir": settings.pop("combine", None)}
    if "material_model" in settings:
        model = settings.pop("material_model")
        params = [
            {"param": name, "val": _normalize_value(value)}
            for name, value in model.items()
            if name != "type"
        ]
        sweep["material"] = {"model_type": model.get("type"), "params": params}
    if isinstance(settings.get("load_curve"), dict):
        settings["load_curve"] = settings["load_curve"]["middle_time"]
    elif "load_curve" in settings and sweep["combine_dir"] is None:
        points = [
            (point["time"], point["load"]) for point in settings.pop("load_curve")
        ]
        sweep["load_curve"] = [
            {"at_time": _normalize_value(time), "load_value": _normalize_value(load)}
            for time, load in points
        ]

    def normalize_entry(entry: str | list) -> list[str]:
        is_sweep_list = sweep["combine_dir"] is not None and isinstance(entry, list)
        return [
            _normalize_value(value) for value in (entry if is_sweep_list else [entry])
        ]

    return sweep | {
        "settings": [
            {"tag": tag, "vals": normalize_entry(entry)}
            for tag, entry in settings.items()
        ]
    }


def _normalize_value(value: str | list) -> str:
    """Normalize a value so that equal settings produce the same file name, e.g. `1e-8` becomes `1e-08`."""
    if isinstance(value, list):
        return f"[{', '.join(map(_normalize_value, value))}]"
    is_decimal = re.fullmatch(
        r"[+-]?(\d+\.\d*|\.\d+|\d+(?=[eE]))([eE][+-]?\d+)?", value
    )
    return repr(float(value)) if is_decimal else value
