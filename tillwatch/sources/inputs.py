"""The five input tables in a data directory, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.sources.tables import Table


@dataclass(frozen=True)
class InputTables:
    """The input tables in a data directory, with their declared schemas."""

    spark: SparkSession
    folder: str

    @property
    def arrivals(self) -> Table:
        """Decoded events as they arrived, before cleaning."""
        return self._table("card_transactions", schemas.ARRIVALS)

    @property
    def merchants(self) -> Table:
        """Merchant master data."""
        return self._table("merchants", schemas.MERCHANTS)

    @property
    def score_log(self) -> Table:
        """Responses from the external scoring service."""
        return self._table("score_log", schemas.SCORE_LOG)

    @property
    def messages(self) -> Table:
        """The retained records of the raw-events topic."""
        return self._table("topic_messages", schemas.MESSAGES)

    @property
    def archived_lines(self) -> Table:
        """JSON Lines exports, archived with one row per line."""
        return self._table("history_lines", schemas.ARCHIVED_LINES)

    def _table(self, name: str, schema: StructType) -> Table:
        return Table(self.spark, f"{self.folder}/{name}.parquet", schema)
