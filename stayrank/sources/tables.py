"""Input table definitions and their schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayrank.sources.csv import read_csv
from stayrank.sources.filesystem import exists
from stayrank.sources.scratch import materialize


@dataclass(frozen=True)
class InputTable:
    """A table stored in a data directory as ``<name>.parquet`` or ``<name>.csv`` (a file or a directory).

    ``repeats_on`` is the deduplication key: rows that match on these columns are duplicates.
    Tables without a deduplication key are assumed to contain no duplicates.
    """

    name: str
    schema: str
    repeats_on: tuple[str, ...] = ()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, deduplicating on ``repeats_on`` if set."""
        df = self.read_raw(spark, data_dir)
        return df.dropDuplicates(list(self.repeats_on)) if self.repeats_on else df

    def read_staged(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like ``read``, but materialize the result so that multi-pass jobs deduplicate only once."""
        return materialize(self.read(spark, data_dir), self.name)

    def read_raw(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table without deduplication, for jobs that count duplicates or are unaffected by them."""
        parquet_path = f"{data_dir}/{self.name}.parquet"
        csv_path = f"{data_dir}/{self.name}.csv"
        if not exists(spark, parquet_path) and exists(spark, csv_path):
            return read_csv(spark, csv_path, self.schema)
        # Reapply the schema: Spark puts partition columns last and includes undeclared ones.
        return (
            spark.read.schema(self.schema)
            .parquet(parquet_path)
            .to(StructType.fromDDL(self.schema))
        )

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Read the table's Parquet files as a stream, without deduplication."""
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default, Spark skips files more than a week older than the newest file seen.
        reader = reader.option("maxFileAge", "36500d")
        # The braces make the path a glob, which can match either a single file or a directory.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


LISTINGS = InputTable(
    "listings",
    "listing_id bigint, host_is_superhost int, neighbourhood_group_cleansed string, accommodates int, "
    "price double, review_scores_rating double",
)
LISTING_LINES = InputTable(
    "listing_lines",
    "line_id bigint, file_name string, exported_at timestamp_ntz, line_text string",
)
GUESTS = InputTable("guests", "user_id bigint, frequency int, last_booked_on date")
BOOKINGS = InputTable(
    "bookings",
    "user_id bigint, booking_num int, listing_id bigint, price double, days_since_last int, "
    "running_avg_price double",
    repeats_on=("user_id", "booking_num"),
)
BOOKING_EVENTS = InputTable(
    "booking_events",
    "event_id bigint, user_id bigint, listing_id bigint, price double, booked_at timestamp_ntz, "
    "received_at timestamp_ntz, note string",
    repeats_on=("event_id",),
)
OFFERS = InputTable(
    "offers",
    "user_id bigint, listing_id bigint, label int, recency int, frequency int, monetary double, "
    "segment int, data_set string",
    repeats_on=("data_set", "user_id", "listing_id", "label", "frequency"),
)
FEATURE_LOG = InputTable(
    "feature_log",
    "user_id bigint, listing_id bigint, label int, frequency int, data_set string, feature_class string, "
    "feature_type string, feature_category string, feature_value double",
    repeats_on=(
        *OFFERS.repeats_on,
        "feature_class",
        "feature_type",
        "feature_category",
    ),
)
LIBSVM_ROWS = InputTable(
    "libsvm_rows",
    "row_id bigint, user_id bigint, listing_id bigint, label int, frequency int, data_set string, "
    "libsvm_features string",
)
LIBSVM_LINES = InputTable(
    "libsvm_lines",
    "line_id bigint, data_set string, file_name string, line_text string",
)
SCORE_LOG = InputTable(
    "score_log",
    "user_id bigint, listing_id bigint, run_no int, y_prob double, label int",
    repeats_on=("run_no", "user_id", "listing_id"),
)
MODEL_TERMS = InputTable(
    "model_terms",
    "feature_index bigint, feature_class string, feature_type string, feature_category string, "
    "weight double, factors array<double>",
)

ALL_TABLES = (
    LISTINGS,
    LISTING_LINES,
    GUESTS,
    BOOKINGS,
    BOOKING_EVENTS,
    OFFERS,
    FEATURE_LOG,
    LIBSVM_ROWS,
    LIBSVM_LINES,
    SCORE_LOG,
    MODEL_TERMS,
)
