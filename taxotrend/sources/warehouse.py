"""Warehouse layout: the locations of stored tables and published documents in an output folder."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from taxotrend.core.scratch import create_scratch_folder
from taxotrend.rules import ScoringRule
from taxotrend.schemas import (
    DAILY_KEY,
    DAILY_LEVELS,
    HOUSE_SERIES_KEY,
    LEVELS,
    PERIOD_GRAINS,
)
from taxotrend.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Warehouse:
    """An output folder of tables and documents. ``compression`` is the Parquet codec for writes."""

    spark: SparkSession
    root: str
    compression: str = "snappy"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of a table or document."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, keys: Sequence[str] = (), **partitions: Sequence[str]
    ) -> VersionedTable:
        """Return a handle to the named Parquet table, which may not exist yet."""
        return VersionedTable(
            self.spark, self.path(name), keys, partitions, compression=self.compression
        )

    @property
    def validated(self) -> VersionedTable:
        """Validated archive facts with their dates and code segments."""
        return self.table("validated", ["id"])

    @property
    def feed(self) -> VersionedTable:
        """Validated, deduplicated feed facts. The key includes the date to narrow lookups."""
        return self.table("feed", ["date", "digest"])

    @property
    def corrections(self) -> VersionedTable:
        """The latest correction per ID across all corrections applied so far."""
        return self.table("corrections", ["id"])

    @property
    def adjustments(self) -> VersionedTable:
        """Deltas per corrected ID to apply to the totals of an externally stored archive."""
        return self.table("adjustments", ["id"])

    @property
    def rejected_lines(self) -> VersionedTable:
        """Malformed export lines with their rejection reason."""
        return self.table("rejected_lines")

    @property
    def daily(self) -> VersionedTable:
        """Daily totals for full codes and each hierarchy level."""
        return self.table("daily", DAILY_KEY, level=DAILY_LEVELS)

    @property
    def days(self) -> VersionedTable:
        """Totals per level and date, used to identify active days during a refresh."""
        return self.table("days", ["date"])

    @property
    def catalogue(self) -> VersionedTable:
        """Every source document with its sitting and volume."""
        return self.table("catalogue", ["filename"])

    @property
    def periods(self) -> VersionedTable:
        """Monthly, quarterly and yearly totals."""
        return self.table("periods", grain=PERIOD_GRAINS, level=LEVELS)

    @property
    def lookup(self) -> VersionedTable:
        """Code-to-label lookup covering all editions of the headings."""
        return self.table("lookup", ["tid"])

    @property
    def theme_series(self) -> VersionedTable:
        """Chart series in JSON Lines format, one series per line."""
        return replace(
            self.table("theme_series"), file_format="json", compression="none"
        )

    @property
    def baselines(self) -> VersionedTable:
        """Baselines per series and ``variant``. Pooled baselines have a null house."""
        return self.table("baselines", ["variant", *HOUSE_SERIES_KEY])

    def scores(self, rule: ScoringRule) -> VersionedTable:
        """Return the table of scored counts for the rule's variant, including non-anomalous ones."""
        return self.table(f"{rule.variant}/scores", rule.series, level=LEVELS)

    def summary_path(self, rule: ScoringRule) -> str:
        """Return the path of the anomaly summary for the rule's variant."""
        return self.path(f"{rule.variant}/anomaly_summary.json")

    def run_report_path(self, rule: ScoringRule) -> str:
        """Return the path of the latest run's per-level metrics for the rule's variant."""
        return self.path(f"{rule.variant}/run_report.json")
