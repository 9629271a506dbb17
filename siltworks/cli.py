"""The command line: run a job over an archive, compute a plot's series, or work on loose files."""

import argparse
import ast
import inspect
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from siltworks.jobs import discover_jobs
from siltworks.operators.snapshots import SnapshotSelector
from siltworks.plans.loading.dumps import ingest_dumps
from siltworks.plans.loading.farm import import_farm, with_farm_files
from siltworks.plans.loading.refresh import refresh
from siltworks.plans.particles.histories import variable_history
from siltworks.plans.particles.states import particle_history
from siltworks.plans.requests.figures import plot
from siltworks.plans.requests.recipes import RECIPES
from siltworks.plans.series import MissingParticleError
from siltworks.plans.specs.contents import catalog_specs
from siltworks.plans.sweeps.generation import generate
from siltworks.plans.sweeps.variants import EXPANSIONS
from siltworks.schema import SETUPS
from siltworks.session import build_session
from siltworks.sinks.output import Output
from siltworks.sources.archive import UPDATED_PART, Archive
from siltworks.sources.farm import Farm
from siltworks.sources.files import read_dump_files, read_spec_files
from siltworks.sources.settings import read_settings_files


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command is None:
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        arguments.command(build_session(), arguments).show(truncate=60)
    except (
        AnalysisException,
        FileNotFoundError,
        MissingParticleError,
        ValueError,
    ) as error:
        parser.exit(1, f"siltworks: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("siltworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the jobs.").set_defaults(command=None)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--out", required=True, help="output folder")
        subparser.set_defaults(command=handler)
        return subparser

    job_parser = add_command("job", _run_job)
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="NAME", help="a name that `list` shows"
    )
    job_parser.add_argument(
        "--data", required=True, help="folder of the archive's tables"
    )
    job_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="a job's option",
    )

    plot_parser = add_command("plot", _run_plot)
    plot_parser.add_argument("recipe", choices=RECIPES)
    plot_parser.add_argument(
        "paths", nargs="+", help="paths of runs or of suite folders"
    )
    plot_parser.add_argument(
        "--data", required=True, help="folder of the archive's tables"
    )
    plot_parser.add_argument(
        "--times",
        type=float,
        nargs="+",
        help="simulated times, in place of the recipe's own",
    )
    plot_parser.add_argument(
        "--every",
        type=int,
        metavar="N",
        help="every Nth snapshot and the last; goes before times",
    )
    plot_parser.add_argument(
        "--samples", type=int, metavar="N", help="about N snapshots; goes before both"
    )
    plot_parser.add_argument(
        "--init", help="path of the run that holds the undeformed geometry"
    )
    plot_parser.add_argument(
        "--strict", action="store_true", help="stop if a particle is missing"
    )
    plot_parser.add_argument(
        "--compare", action="store_true", help="put all runs into one figure"
    )
    plot_parser.add_argument(
        "--output",
        metavar="NAME",
        help="name of the figure; by default, or as `std`, that of the run",
    )

    particle_parser = add_command("particle", _run_particle)
    particle_parser.add_argument("run_id", type=int)
    particle_parser.add_argument("particle_id", type=int)
    particle_parser.add_argument(
        "--data", required=True, help="folder of the archive's tables"
    )
    particle_parser.add_argument(
        "--variable",
        help="only this variable, which may be one that is extracted but not loaded",
    )

    import_parser = add_command("import", _run_import)
    import_parser.add_argument("folder", help="holds the suite folders, at any depth")
    import_parser.add_argument(
        "--setup", choices=SETUPS, help="the laboratory setup that all these runs model"
    )

    refresh_parser = add_command("refresh", _run_refresh)
    refresh_parser.add_argument(
        "--data", required=True, help="folder of the archive's tables"
    )
    refresh_parser.add_argument(
        "--farm", help="take listings, dumps and new runs from this farm folder"
    )
    refresh_parser.add_argument(
        "--setup",
        choices=SETUPS,
        help="the laboratory setup that the farm's new runs model",
    )

    generate_parser = add_command("generate", _run_generate)
    generate_parser.add_argument("spec", help="the base input file")
    generate_parser.add_argument(
        "settings", help="a YAML settings file, or a folder of them"
    )
    generate_parser.add_argument(
        "--expansion",
        choices=EXPANSIONS,
        default="independent",
        help="how values become variants",
    )

    add_command("ingest", _run_ingest).add_argument(
        "folder", help="holds run_id=<id>/var_name=<name>/timestep=<step>/<file>"
    )
    add_command("catalog", _run_catalog).add_argument(
        "folder", help="holds the input files"
    )
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a job over an archive and keep its rows under `result` in the output folder."""
    job = discover_jobs()[arguments.name]
    options = dict(arguments.set)
    valid_options = list(inspect.signature(job).parameters)[2:]
    if unknown_options := sorted(options.keys() - set(valid_options)):
        raise ValueError(
            f"{arguments.name} has no option {', '.join(unknown_options)}."
        )
    if "out_dir" in valid_options:
        options["out_dir"] = arguments.out
    result_df = job(spark, arguments.data, **options)
    with Output(spark, arguments.out).part("result").replace() as writer:
        return writer.table("rows", result_df)


def _run_plot(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Write the series of a figure as .dat text, and the figure with its labels and closed-form curves."""
    archive = Archive(spark, arguments.data)
    output = Output(spark, arguments.out)
    options = {"init_path": arguments.init, "strict": arguments.strict}
    options |= {"compare": arguments.compare, "out_name": arguments.output}
    if (
        selector := SnapshotSelector(
            arguments.times, arguments.every, arguments.samples
        )
    ) != SnapshotSelector():
        options["selector"] = selector
    return plot(archive, arguments.recipe, arguments.paths, output, **options)


def _run_particle(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Write the history of one particle as .dat text."""
    particle_args = (
        Archive(spark, arguments.data),
        arguments.run_id,
        arguments.particle_id,
    )
    history = (
        variable_history(*particle_args, arguments.variable)
        if arguments.variable
        else particle_history(*particle_args)
    )
    with Output(spark, arguments.out).replace() as writer:
        saved_history = writer.table("history", history)
        writer.dat(
            "dat",
            saved_history,
            order=["sim_time", "component"] if arguments.variable else ["sim_time"],
        )
    return saved_history


def _run_import(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Build a new archive, in the output folder, from the files in a farm's suite folders."""
    return import_farm(
        Farm(spark, arguments.folder), Archive(spark, arguments.out), arguments.setup
    )


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Load new listings and dumps and update the plots. The output folder then serves as `--data` of other commands."""
    archive = Archive(spark, arguments.data)
    output = Output(spark, arguments.out)
    if arguments.farm:
        latest_archive = (
            Archive(spark, output.folder)
            if output.part(UPDATED_PART).editions()
            else archive
        )
        archive = with_farm_files(
            archive,
            Farm(spark, arguments.farm),
            latest_archive.table("runs"),
            arguments.setup,
        )
    return refresh(archive, output)


def _run_generate(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Generate a suite, or one edited input file, from a base file and its settings."""
    specs = read_spec_files(spark, arguments.spec)
    spec_rows = specs.select("spec_id").take(2)
    if len(spec_rows) != 1:
        raise ValueError(f"{arguments.spec} is not a single input file.")
    sweeps = read_settings_files(spark, arguments.settings, spec_rows[0].spec_id)
    output = Output(spark, arguments.out)
    documents = generate(sweeps, specs, output, arguments.expansion)
    if not (warnings := output.read("warnings")).isEmpty():
        warnings.select("tag", "reason").show(truncate=False)
    print(f"Input files are under {output.latest('inputs')}")
    return documents.orderBy("sweep_id", "variant_no").select(
        "file_name", "title", "filebase", "effective"
    )


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Load the extracted text files of a folder that are not loaded yet."""
    return ingest_dumps(
        read_dump_files(spark, arguments.folder), Output(spark, arguments.out)
    )


def _run_catalog(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Catalog the input files of a folder."""
    return catalog_specs(
        read_spec_files(spark, arguments.folder), Output(spark, arguments.out)
    )
