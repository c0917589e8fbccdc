"""The alias manifest, which maps canonical names to each cycle's raw column names and scale suffixes."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from crosswave.design import CYCLES, with_core_scales
from crosswave.errors import DataCheckError
from crosswave.sources.tables import read_table

# The manifest has one row per column or scale, so it is small enough to collect to the driver.
MAX_ENTRIES = 10_000

Aliases = dict[str, dict[int, str]]


@dataclass(frozen=True)
class Manifest:
    """Raw column names and plausible value suffixes, keyed by canonical name and cycle, plus each scale's domain."""

    columns: Aliases
    scales: Aliases
    domains: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_table(cls, cycle_aliases: DataFrame) -> "Manifest":
        """Build a manifest from a table with `name`, `kind` and one `y{cycle}` column per cycle."""
        rows = collect_manifest_entries(cycle_aliases, "The alias manifest")

        def get_aliases(kind: str) -> Aliases:
            return {
                row["name"]: {
                    cycle: row[f"y{cycle}"]
                    for cycle in CYCLES
                    if row[f"y{cycle}"] is not None
                }
                for row in rows
                if row["kind"] == kind
            }

        domains = {
            row["name"]: row["domain"]
            for row in rows
            if row["kind"] == "scale" and row.asDict().get("domain")
        }
        return cls(get_aliases("column"), get_aliases("scale"), domains)

    @property
    def reported_scales(self) -> tuple[str, ...]:
        """The core scales, plus any other scale that has a suffix in at least one cycle."""
        return with_core_scales(
            scale for scale, suffixes in self.scales.items() if suffixes
        )

    def listed_columns(self, cycle: int) -> list[str]:
        """Return the raw column names that the manifest lists for a cycle."""
        return [aliases[cycle] for aliases in self.columns.values() if cycle in aliases]


def read_manifest(
    spark: SparkSession, source_dir: str, path: str | None = None
) -> Manifest:
    """Read the manifest from the Parquet table at `path`, defaulting to the `cycle_aliases` table in `source_dir`."""
    return Manifest.from_table(
        spark.read.parquet(path)
        if path
        else read_table(spark, source_dir, "cycle_aliases")
    )


def collect_manifest_entries(
    df: DataFrame, description: str, rows_per_entry: int = 1
) -> list[Row]:
    """Collect `df` to the driver, raising `DataCheckError` if it has more than `rows_per_entry * MAX_ENTRIES` rows."""
    rows = df.take(rows_per_entry * MAX_ENTRIES + 1)
    if len(rows) > rows_per_entry * MAX_ENTRIES:
        raise DataCheckError(f"{description} has more than {MAX_ENTRIES} entries")
    return rows
