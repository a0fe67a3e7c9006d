"""A typed table of records with a quarantine for values that could not be loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from moodtide.functions.clock import utc_date
from moodtide.operators.records import decode_records
from moodtide.sources.tables import AppendTable

_FIELDS = ("timestamp", "text", "sentiment")


class RecordTable(AppendTable):
    """A table with records in ``area=records``, partitioned by UTC day, and rejected values in ``area=quarantine``.

    A single write populates both partitions, so each value is decoded once and stored in exactly one of them.
    """

    def store(
        self,
        df: DataFrame,
        raw_col: str,
        token: str,
        source_files: DataFrame | None = None,
    ) -> None:
        """Decode ``column`` and add the rows. Their other columns, which say where they came from, are kept."""
        is_valid = col("problem").isNull()
        routed_df = decode_records(df, raw_col, with_text=True).withColumns(
            {
                **{name: when(is_valid, col(name)) for name in _FIELDS},
                raw_col: when(~is_valid, col(raw_col)),
                "area": when(is_valid, "records").otherwise("quarantine"),
                "day": utc_date("timestamp"),
            }
        )
        self.append(routed_df, token, ["area", "day"], source_files)

    def records(self) -> DataFrame:
        """Return the valid records."""
        return self.read().filter(col("area") == "records").drop("area", "problem")

    def quarantine(self) -> DataFrame:
        """Return the rejected raw values with their source metadata and ``problem``."""
        return (
            self.read()
            .filter(col("area") == "quarantine")
            .drop("area", "day", *_FIELDS)
        )

    def outcomes(self, metadata_cols: list[str], accepted: str) -> DataFrame:
        """Return valid and quarantined rows. ``outcome`` is the row's problem, or the ``accepted`` label if valid."""
        return self.read().select(
            *metadata_cols,
            coalesce("problem", lit(accepted)).alias("outcome"),
            *_FIELDS
        )
