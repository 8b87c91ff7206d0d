"""Storage for an output folder's single weather cube and its monthly normals."""

import datetime as dt
import logging
import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridrisk.domain import VARIABLES
from gridrisk.functions.dates import get_contiguous_date_ranges, days_between
from gridrisk.operators.bucketed_cube import BucketedCube
from gridrisk.operators.cube import Calendar, Cube, current_readings
from gridrisk.operators.joins import estimate_table_bytes
from gridrisk.operators.summaries import month_summaries, normals_from_summaries
from gridrisk.schemas import CUBE_SCHEMA, SOURCE_SCHEMAS
from gridrisk.session import get_shuffle_partitions
from gridrisk.sources.buckets import BucketedTable
from gridrisk.sources.outputs import PARTITION_BY_MONTH, Table

log = logging.getLogger(__name__)

NODES_TABLE_NAME = "cube_coordinates"
CUBE_SORT_KEY = ("node_id", "date")
PARTITION_BY_CALENDAR_MONTH = {"calendar_month": "month"}

YearMonth = tuple[int, int]


def estimate_bucket_count(readings_df: DataFrame) -> int:
    """Estimate a bucket count that keeps both file and task sizes manageable.

    Uses the square root of the size in megabytes, capped at the number of shuffle partitions.
    """
    num_buckets = math.isqrt(estimate_table_bytes(readings_df) >> 20) + 1
    return min(num_buckets, get_shuffle_partitions(readings_df.sparkSession))


def _with_initial_version(current_df: DataFrame, version: int) -> DataFrame:
    return current_df.withColumns({"versions": lit(1), "merged_in": lit(version)})


def _upsert_readings(
    existing_df: DataFrame, readings_df: DataFrame, version: int
) -> DataFrame:
    updates_df = readings_df.select("node_id", "date", "reading_id", *VARIABLES)
    is_changed_sql = (
        "NOT max(reading_id) <=> max(IF(versions IS NULL, NULL, reading_id))"
    )
    return current_readings(
        existing_df.unionByName(updates_df, allowMissingColumns=True),
        extras=[
            f"coalesce(max(versions), 0) + int({is_changed_sql}) AS versions",
            f"IF({is_changed_sql}, {version}, max(merged_in)) AS merged_in",
        ],
    )


class StoredCube:
    """The latest reading for each node and day, partitioned by month and bucketed by node.

    Each commit records the stored days, so a job can select months without scanning them, and the
    version that last wrote each month. The summaries and normals record the cube version they were
    built from: they are ignored once stale, and are refreshed incrementally by month.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BucketedTable(
            spark,
            folder,
            "climate_cube",
            CUBE_SCHEMA,
            PARTITION_BY_MONTH,
            CUBE_SORT_KEY,
        )
        self.nodes = Table(
            spark, folder, NODES_TABLE_NAME, SOURCE_SCHEMAS["grid_nodes"]
        )
        self.summaries = Table(spark, folder, "month_summaries")
        self.normals = Table(spark, folder, "monthly_normals")

    @property
    def days(self) -> list[dt.date]:
        date_ranges = (
            map(dt.date.fromisoformat, bounds)
            for bounds in self.table.properties.get("days", [])
        )
        return [day for bounds in date_ranges for day in days_between(*bounds)]

    @property
    def written_in(self) -> dict[YearMonth, int]:
        """Mapping from each stored ``(year, month)`` to the cube version that last wrote it."""
        return {
            (year, month): v
            for year, month, v in self.table.properties.get("months", [])
        }

    def valid_normals(self) -> DataFrame | None:
        """Return the stored normals, or ``None`` if they are missing or stale."""
        return self.normals.read() if self._is_current(self.normals) else None

    def renew_normals(self) -> DataFrame:
        """Incrementally refresh the summaries and normals, and return the normals.

        Reads only the changed months of the cube, and the summaries for those calendar months
        across all years.
        """

        def compute_normals(changed_months: list[YearMonth]) -> DataFrame:
            stale_months = {month for _, month in changed_months}
            return normals_from_summaries(
                self.summaries.read(m for m in self.written_in if m[1] in stale_months)
            )

        self._catch_up(
            self.summaries,
            PARTITION_BY_MONTH,
            lambda months: month_summaries(self.table.read(months)),
        )
        self._catch_up(self.normals, PARTITION_BY_CALENDAR_MONTH, compute_normals)
        return self.normals.read()

    def open(self) -> BucketedCube:
        readings_df = self.table.scan().drop("versions", "merged_in")
        days = tuple(self.days)
        return BucketedCube(
            readings_df, self.table.buckets, self.valid_normals(), Calendar(days)
        )

    def replace(self, cube: Cube, num_buckets: int | None = None) -> None:
        """Overwrite the stored cube. The bucket count defaults to ``estimate_bucket_count``."""
        version = self.table.version + 1
        self.table.buckets = num_buckets or estimate_bucket_count(cube.readings)
        df = _with_initial_version(cube.grouped(self.table.bucket), version)
        self.table.write_dealt(
            df, begun_in=version, **self._coverage(cube.calendar.days, [], {})
        )

    def merge(
        self,
        readings_df: DataFrame,
        delivery_name: str,
        days: Iterable[dt.date] | None = None,
    ) -> None:
        """Upsert a delivery, skipping it if ``delivery_name`` has already been merged.

        A reading replaces the stored one only if its id is higher. Only the months covering
        ``days`` are read and rewritten; if omitted, the days are derived from the readings. The
        delivery name is committed atomically with its rows.
        """
        merged_deliveries = self.table.properties.get("deliveries", {})
        version = self.table.version + 1
        if delivery_name in merged_deliveries:
            log.info("delivery %s was merged before", delivery_name)
            return
        if not self.table.exists:
            self.table.buckets = estimate_bucket_count(readings_df)
        days = set(Cube(readings_df).calendar.days if days is None else days)
        if self.table.exists:
            existing_df = self.table.read({(day.year, day.month) for day in days})
            merged_df = _upsert_readings(existing_df, readings_df, version)
        else:
            merged_df = _with_initial_version(Cube(readings_df).current, version)
        coverage = self._coverage(days, self.days, self.written_in)
        deliveries = merged_deliveries | {delivery_name: version}
        self.table.replace_partitions(merged_df, deliveries=deliveries, **coverage)
        log.info("delivery %s is merged", delivery_name)

    def changed_by(self, delivery_name: str) -> DataFrame:
        """Return the still-current readings a delivery inserted (``versions`` is 1) or updated."""
        version = self.table.properties["deliveries"][delivery_name]
        return self.table.read(self._written_after(version - 1)).filter(
            f"merged_in = {version}"
        )

    def _coverage(
        self,
        new_days: Iterable[dt.date],
        existing_days: list[dt.date],
        month_versions: dict,
    ) -> dict:
        """Build the ``days`` and ``months`` properties for the next write, covering ``new_days``."""
        month_versions = month_versions | {
            (day.year, day.month): self.table.version + 1 for day in new_days
        }
        month_entries = [
            (*month, version) for month, version in sorted(month_versions.items())
        ]
        return {
            "days": get_contiguous_date_ranges([*existing_days, *new_days]),
            "months": month_entries,
        }

    def _written_after(self, version: int) -> list[YearMonth]:
        return [
            month
            for month, month_version in self.written_in.items()
            if month_version > version
        ]

    def _is_current(self, derived_table: Table) -> bool:
        return (
            derived_table.exists
            and derived_table.properties.get("cube_version", 0) == self.table.version
        )

    def _catch_up(
        self,
        derived_table: Table,
        layout: dict,
        compute: Callable[[list[YearMonth]], DataFrame],
    ) -> None:
        if self._is_current(derived_table):
            return
        processed_version, derived_table.layout = (
            derived_table.properties.get("cube_version", 0),
            layout,
        )
        is_incremental = processed_version >= self.table.properties.get("begun_in", 1)
        write = (
            derived_table.replace_partitions if is_incremental else derived_table.write
        )
        write(
            compute(self._written_after(processed_version)),
            cube_version=self.table.version,
        )
