"""Study design constants and helpers: cycles, scales, weights and response categories."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CYCLES = (2000, 2003, 2006, 2009, 2012, 2015, 2018, 2022)

DOMAINS = ("literacy", "math", "science")

# Core scales present in every dataset. The alias manifest may add more.
SCALES = (*DOMAINS, "math_content_shape", "math_content_change")

# Each score is published as several plausible values: five before 2015, ten since.
MIN_PLAUSIBLE_VALUES = 5
MAX_PLAUSIBLE_VALUES = 10
MAX_PLAUSIBLE_VALUES_SINCE = 2015

# Sampling error is estimated by balanced repeated replication (BRR) with Fay's adjustment.
NUM_REPLICATES = 80
FAY_FACTOR = 0.5

# Education levels, lowest first. "None" is a label, not a missing value.
ISCED_LEVELS = (
    "None",
    "ISCED 1",
    "ISCED 2",
    "ISCED 3B, C",
    "ISCED 3A, ISCED 4",
    "ISCED 5B",
    "ISCED 5A, 6",
)

SEXES = ("Female", "Male")

NATIVE = "Native"
SECOND_GENERATION = "Second-Generation"
FIRST_GENERATION = "First-Generation"
GENERATIONS = (NATIVE, SECOND_GENERATION, FIRST_GENERATION)

# Background variables that are harmonized and imputed.
COVARIATES = (
    "grade_lead",
    "age",
    "sex",
    "immigrant_generation",
    "speaks_test_language_at_home",
    "mothers_isced",
    "fathers_isced",
    "highest_isei",
    "escs",
)

# Columns that identify a reporting unit. All three are equal for a country that participates as a whole.
GEO_UNIT_COLUMNS = ("country", "economy", "region")

# Stored datasets are partitioned by these columns, and each partition is imputed independently.
PARTITION_KEYS = ("cycle", "country", "region")


def cycle_ordinal(cycle: int) -> int:
    """Return the 1-based position of a cycle in the study."""
    return CYCLES.index(cycle) + 1


def num_plausible_values(cycle: int) -> int:
    """Return the number of plausible values per scale in a cycle."""
    return (
        MAX_PLAUSIBLE_VALUES
        if cycle >= MAX_PLAUSIBLE_VALUES_SINCE
        else MIN_PLAUSIBLE_VALUES
    )


def cycle_ordinal_expr() -> Column:
    """Return an expression that computes `cycle_ordinal` from the `cycle` column."""
    return F.expr(
        "CASE cycle "
        + " ".join(f"WHEN {cycle} THEN {cycle_ordinal(cycle)}" for cycle in CYCLES)
        + " END"
    )


def num_plausible_values_expr() -> Column:
    """Return an expression that computes `num_plausible_values` from the `cycle` column.

    A null cycle raises an error, since any default could drop rows or create spurious ones.
    """
    cycle = "coalesce(cycle, int(raise_error('A row has no cycle')))"
    return F.expr(
        f"IF({cycle} >= {MAX_PLAUSIBLE_VALUES_SINCE}, {MAX_PLAUSIBLE_VALUES}, {MIN_PLAUSIBLE_VALUES})"
    )


def with_core_scales(scales: Iterable[str]) -> tuple[str, ...]:
    """Return `SCALES`, followed by any additional `scales` in alphabetical order."""
    return (*SCALES, *sorted(set(scales) - set(SCALES)))


def infer_scales(columns: Iterable[str]) -> tuple[str, ...]:
    """Infer a wide dataset's scales from its column names. The core scales are always included."""
    return with_core_scales(
        match[1] for name in columns if (match := re.fullmatch(r"pv[0-9]+(\D.*)", name))
    )


def get_scale_domain(wide: DataFrame, scale: str) -> str:
    """Return the domain whose weights apply to a scale.

    Uses the column metadata set by `with_scale_domains`, falling back to the prefix of the scale's name.
    """
    first_pv_column = plausible_value_columns(scale)[0]
    metadata_domain = (
        wide.schema[first_pv_column].metadata.get("domain")
        if first_pv_column in wide.columns
        else None
    )
    domain = metadata_domain or next(
        (name for name in DOMAINS if f"{scale}_".startswith(f"{name}_")), None
    )
    if domain is None:
        raise ValueError(
            f"The domain of the scale {scale} is not known; note it with `with_scale_domains`"
        )
    return domain


def with_scale_domains(wide: DataFrame, domains: Mapping[str, str]) -> DataFrame:
    """Store each non-core scale's domain, from the manifest or catalog, as column metadata, which Parquet preserves."""
    domain_by_column = {
        plausible_value_columns(scale)[0]: domain
        for scale, domain in domains.items()
        if scale not in SCALES
    }
    for name in filter(domain_by_column.get, wide.columns):
        wide = wide.withMetadata(name, {"domain": domain_by_column[name]})
    return wide


def plausible_value_columns(scale: str) -> list[str]:
    """Return the wide-format column names of a scale's plausible values."""
    return [f"pv{i}{scale}" for i in range(1, MAX_PLAUSIBLE_VALUES + 1)]


def final_weight_column(domain: str) -> str:
    """Return the column name of a domain's final student weight."""
    return f"w_{domain}_student_final"


def all_weight_columns(domain: str) -> list[str]:
    """Return the column names of a domain's final weight, followed by its replicate weights."""
    return [
        final_weight_column(domain),
        *(f"w_{domain}_student_r{r}" for r in range(1, NUM_REPLICATES + 1)),
    ]
