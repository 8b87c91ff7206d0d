"""Split model rows by year into training, validation and test sets."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from gridrisk.domain import MODEL_INPUTS, SAMPLE_KEY, VALIDATION_YEAR
from gridrisk.functions.dates import SPLITS
from gridrisk.models.encoding import Encoder, with_split
from gridrisk.session import run_concurrently
from gridrisk.workspace import materialized

log = logging.getLogger(__name__)

_MODEL_COLUMNS = (*MODEL_INPUTS, "land_use")


def select_occurrence_rows(features_df: DataFrame) -> DataFrame:
    """Select the classifier input: complete feature rows. Requires a ``split`` column."""
    return features_df.filter("complete").select(
        *SAMPLE_KEY, "date", "split", *_MODEL_COLUMNS
    )


def select_burned_area_rows(features_df: DataFrame) -> DataFrame:
    """Select the regressor input: complete fire rows, with ``actual`` = ln(1 + burned area)."""
    return features_df.filter(
        "complete AND target = 1 AND burned_area_ha >= 0"
    ).selectExpr(
        "sample_id AS event_id",
        "split",
        "log1p(burned_area_ha) AS actual",
        *_MODEL_COLUMNS
    )


@dataclass(frozen=True)
class Splits:
    """Materialized model rows with their ``split``, and the row count of each split.

    ``tasks`` optionally overrides the default number of tasks used for training.
    """

    rows: DataFrame
    sizes: dict[str, int]
    dropped: int
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        features_df: DataFrame,
        select_rows: Callable[[DataFrame], DataFrame],
        validation_year: int = VALIDATION_YEAR,
        num_tasks: int | None = None,
    ) -> "Splits":
        """Split feature rows, using ``select_occurrence_rows`` or ``select_burned_area_rows``."""
        columns = (
            *SAMPLE_KEY,
            "date",
            "split",
            "complete",
            "burned_area_ha",
            *_MODEL_COLUMNS,
        )
        split_df = materialized(
            with_split(features_df, validation_year).select(*columns)
        )
        selected_df = select_rows(split_df)
        sizes, num_dropped = run_concurrently(
            features_df.sparkSession,
            selected_df.select(
                *(count_if(col("split") == name) for name in SPLITS)
            ).first,
            split_df.filter("NOT complete").count,
        )
        log.info(
            "dropped %d incomplete rows; %d train, %d val, %d test remain",
            num_dropped,
            *sizes
        )
        return cls(selected_df, dict(zip(SPLITS, sizes)), num_dropped, num_tasks)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def val(self) -> DataFrame:
        return self.rows.filter("split = 'val'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")

    @property
    def train_and_val(self) -> DataFrame:
        return self.rows.filter("split != 'test'")

    @cached_property
    def encoder(self) -> Encoder:
        """The feature scaling and categories, fitted on the training set only."""
        return Encoder.fit(self.train)
