"""Run a job from the command line: `python -m crosswave --help`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from crosswave.imputation.plan import DEFAULT_QUALITY
from crosswave.operators.checks import expect_no_findings
from crosswave.operators.sampling import FRACTION_WEIGHTS
from crosswave.plans.added_stages import BUILTIN_STAGES
from crosswave.plans.extract import extract_study_dataset
from crosswave.plans.imputed import impute_dataset, report_scores
from crosswave.plans.long import pivot_dataset
from crosswave.plans.metadata import (
    publish_harmonized_coverage,
    publish_metadata,
    report_listed_scales,
)
from crosswave.plans.provenance import STAGES
from crosswave.plans.refresh import compare_versions, refresh_datasets
from crosswave.plans.release import STEPS, run_release
from crosswave.plans.trace import trace_imputations
from crosswave.plans.wide import build_wide, calibrate_and_build, resume_wide_build
from crosswave.session import build_session
from crosswave.sources.csv import write_csv
from crosswave.sources.datasets import ARCHIVE_COMPRESSION_LEVEL
from crosswave.sources.tables import read_table
from crosswave.sources.versions import (
    get_current_version_path,
    iter_published_versions,
    restore_version,
)

ARGUMENTS = {
    "source": {"help": "folder to read from"},
    "destination": {"help": "folder of the dataset to write"},
    "dataset": {"help": "folder of the wide dataset"},
    "lookups": {"help": "folder with the hand-kept lookup tables"},
    "output": {"help": "folder to write to"},
    "metadata": {"help": "folder with the published CSV tables"},
    "variables": {"nargs": "+", "help": "variables that the study needs"},
    "build": {"help": "folder for all datasets of the release"},
    "from_stage": {
        "choices": [*STAGES, *BUILTIN_STAGES],
        "help": "first stage to recompute",
    },
    "long": {"help": "folder of the long dataset"},
    "imputed": {"help": "folder of the imputed dataset"},
    "number": {"type": int, "help": "number of an earlier version"},
    "--stages": {
        "nargs": "*",
        "choices": BUILTIN_STAGES,
        "default": [],
        "help": "stages to run after the built-in ones",
    },
    "--cluster-by": {
        "choices": FRACTION_WEIGHTS,
        "help": "sample fraction whose filters should skip most rows",
    },
    "--manifest": {"help": "alias manifest to use in place of the source's own"},
    "--threshold": {
        "type": float,
        "default": 0.5,
        "help": "coverage from which a cycle is usable",
    },
    "--least-cycles": {
        "type": int,
        "default": 6,
        "help": "usable cycles that a unit needs",
    },
    "--organization": {"required": True, "help": "organization whose members to keep"},
    "--joined-by": {
        "type": int,
        "required": True,
        "help": "year by which they must have joined",
    },
    "--until": {"choices": STEPS, "default": STEPS[-1], "help": "last step to make"},
    "--limit": {
        "type": int,
        "default": 0,
        "help": "process only this many partitions; 0 means all",
    },
    "--safe": {
        "action": "store_true",
        "help": "report a failing partition and finish the others",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the partitions that are complete and current",
    },
    "--quality": {
        "type": int,
        "default": DEFAULT_QUALITY,
        "help": "coverage in percent from which to impute",
    },
    "--level": {
        "type": int,
        "default": ARCHIVE_COMPRESSION_LEVEL,
        "help": "zstd compression level",
    },
}


def pivot(spark: SparkSession, **arguments) -> None:
    """Reshape a wide dataset to long format."""
    _exit_on_failures(len(pivot_dataset(spark, **arguments).failed))


def run_imputation(spark: SparkSession, lookups: str, **arguments) -> None:
    """Impute the missing scores and responses in a wide or long dataset."""
    status = impute_dataset(
        spark, isced_years=read_table(spark, lookups, "isced_years"), **arguments
    )
    _exit_on_failures(status.filter("status = 'failed'").count())


def refresh_stale_partitions(
    spark: SparkSession, dataset: str, lookups: str, **arguments
) -> None:
    """Recompute the long and imputed partitions that are stale after a correction to the wide dataset."""
    result = refresh_datasets(
        spark,
        dataset,
        isced_years=read_table(spark, lookups, "isced_years"),
        **arguments,
    )
    print(f"Partitions redone: {len(result.long)} long, {len(result.imputed)} imputed")
    print(f"Partitions withdrawn: {len(result.withdrawn)}")


def print_current_path(spark: SparkSession, dataset: str) -> None:
    """Print the path of a dataset's current version, which any Parquet reader can open."""
    print(get_current_version_path(spark, dataset))


def print_versions(spark: SparkSession, dataset: str) -> None:
    """List a dataset's published versions, the current one first."""
    for version in iter_published_versions(spark, dataset):
        print(*version)


def run_version_comparison(
    spark: SparkSession, dataset: str, number: int, output: str
) -> None:
    """Write a CSV report of the wide dataset's partitions and columns that changed since an earlier version."""
    write_csv(
        compare_versions(spark, dataset, number), output, ["cycle", "country", "region"]
    )


def scales(spark: SparkSession, dataset: str, metadata: str, output: str) -> None:
    """Write a CSV report of means and trends for every scale in the catalog."""
    write_csv(
        report_listed_scales(spark, dataset, metadata).rows,
        output,
        ["country", "scale", "cycle"],
    )


def run_report(spark: SparkSession, source: str, output: str) -> None:
    """Write a CSV report of means, immigrant gaps and trends from an imputed dataset."""
    write_csv(
        report_scores(spark, source),
        output,
        ["country", "domain", "statistic", "cycle"],
    )


def run_audit(spark: SparkSession, build: str) -> None:
    """Check cell by cell that a release's long and imputed datasets preserve the wide dataset's observed values."""
    trace = trace_imputations(
        spark, f"{build}/wide", f"{build}/long", f"{build}/imputed"
    )
    expect_no_findings(trace.findings, "The rows of the datasets do not pair up")
    expect_no_findings(
        trace.rows.filter("altered != ''"), "Observed cells were altered"
    )


JOBS = {
    "release": (run_release, "source build --until --quality --level"),
    "build": (
        build_wide,
        "source destination --stages --manifest --cluster-by --level",
    ),
    "calibrate": (
        calibrate_and_build,
        "source destination --stages --manifest --cluster-by --level",
    ),
    "resume": (
        resume_wide_build,
        "source dataset from_stage --stages --manifest --level",
    ),
    "locate": (print_current_path, "dataset"),
    "versions": (print_versions, "dataset"),
    "compare": (run_version_comparison, "dataset number output"),
    "restore": (restore_version, "dataset number"),
    "refresh": (
        refresh_stale_partitions,
        "dataset long imputed lookups --quality --level",
    ),
    "metadata": (publish_metadata, "dataset lookups output"),
    "pivot": (pivot, "source destination --limit --safe --resume --level"),
    "impute": (
        run_imputation,
        "source destination lookups --quality --limit --safe --resume --level",
    ),
    "coverage": (publish_harmonized_coverage, "dataset output"),
    "extract": (
        extract_study_dataset,
        "dataset metadata output variables --threshold --least-cycles --organization --joined-by",
    ),
    "report": (run_report, "source output"),
    "scales": (scales, "dataset metadata output"),
    "audit": (run_audit, "build"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job."""
    parser = argparse.ArgumentParser(prog="crosswave")
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (job, arguments) in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig()
    logging.getLogger("crosswave").setLevel(logging.INFO)
    if "stages" in arguments:
        arguments["stages"] = [BUILTIN_STAGES[name] for name in arguments["stages"]]
    job, _ = JOBS[arguments.pop("job")]
    job(build_session(), **arguments)


def _exit_on_failures(num_failed: int) -> None:
    if num_failed:
        raise SystemExit(f"{num_failed} partitions failed; the others were written")


if __name__ == "__main__":
    main()
