"""Booking history stored as Parquet, partitioned by booking number."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stayrank.sources.tables import BOOKINGS
from stayrank.sources.workspace import Workspace


class PartitionedBookingsTable:
    """A bookings table with a ``last_price`` column, which is omitted from the ``booking_num=1`` partition.

    Reads use an explicit schema, so the column is present regardless of which partition is read first
    and there is no need to scan Parquet footers to merge schemas.
    """

    def __init__(self, workspace: Workspace, name: str):
        self.workspace = workspace
        self.name = name
        self.schema = StructType.fromDDL(f"{BOOKINGS.schema}, last_price double")

    def replace_all(self, bookings: DataFrame) -> None:
        """Overwrite the entire table with ``bookings``."""
        self.workspace.replace(
            bookings.filter("booking_num IS DISTINCT FROM 1"),
            self.name,
            folders_by="booking_num",
        )
        self.replace(1, bookings)

    def replace(self, booking_num: int, bookings: DataFrame) -> None:
        """Overwrite only the ``booking_num`` partition with the matching rows of ``bookings``."""
        df = bookings.filter(f"booking_num = {booking_num}").drop("booking_num")
        self.workspace.replace(
            df.drop("last_price") if booking_num == 1 else df, self._folder(booking_num)
        )

    def read(self, booking_num: int | None = None) -> DataFrame:
        """Read the entire table, or one existing partition without listing the others."""
        reader = self.workspace.spark.read.schema(self.schema).option(
            "basePath", self.workspace.path(self.name)
        )
        relative_path = self.name if booking_num is None else self._folder(booking_num)
        return reader.parquet(self.workspace.path(relative_path)).to(self.schema)

    def _folder(self, booking_num: int) -> str:
        return f"{self.name}/booking_num={booking_num}"
