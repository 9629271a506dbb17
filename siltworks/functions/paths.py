"""Path conventions for the simulation farm's input files, result archives, logs and figures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siltworks.functions.text import remove_suffix

# File extensions used by the simulator.
INPUT_SUFFIX = ".ups"
ARCHIVE_SUFFIX = ".uda"
LOG_SUFFIX = ".log"


def join_path(folder: Column | str, name: Column | str) -> Column:
    """Join a directory path and an entry name with a slash."""
    return F.concat(folder, F.lit("/"), name)


def parent_folder(path: Column) -> Column:
    """Return the path without its last component."""
    return F.regexp_replace(path, r"/[^/]*\z", "")


def basename(path: Column) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def is_input_file(file_name: Column) -> Column:
    """Return true for simulator input files, excluding backups such as `a.ups~` or `a.ups.bak`."""
    return file_name.endswith(INPUT_SUFFIX)


def is_archive_name(name: Column) -> Column:
    """Return true if a dot-separated component is the archive extension: `a.uda.000` matches, `cuda` does not."""
    return F.array_contains(F.split(name, r"\."), ARCHIVE_SUFFIX.lstrip("."))


def figure_path(run_path: Column) -> Column:
    """Return a run's default figure path: the run path up to the first dot, plus `.pdf`."""
    return F.concat(F.substring_index(run_path, ".", 1), F.lit(".pdf"))


def log_path(input_path: Column) -> Column:
    """Return the path of the log file next to an input file."""
    return F.concat(remove_suffix(input_path, INPUT_SUFFIX), F.lit(LOG_SUFFIX))
