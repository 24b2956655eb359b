"""The date dimension. Sales outside its date range are excluded from all reports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.times import date_key


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the date dimension."""

    first: date = date(2016, 1, 1)
    last: date = date(2026, 12, 31)

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(f"A calendar cannot run from {self.first} to {self.last}.")

    @property
    def covers(self) -> str:
        """The SQL ``BETWEEN`` clause to append to a date key to test whether it is in range."""
        return f"BETWEEN {self.first:%Y%m%d} AND {self.last:%Y%m%d}"


def build_calendar(spark: SparkSession, calendar: Calendar = Calendar()) -> DataFrame:
    """Build one row per day. Weeks and weekdays follow ISO 8601; ``is_holiday`` is always false."""
    day = F.col("full_date")
    offsets_df = spark.range((calendar.last - calendar.first).days + 1, numPartitions=1)
    start_date = F.lit(calendar.first.isoformat()).cast("date")
    return offsets_df.select(
        F.date_add(start_date, F.col("id").cast("int")).alias("full_date")
    ).select(
        date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.date_format(day, "'Q'Q yyyy").alias("quarter_name"),
        F.month(day).alias("month_num"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.weekofyear(day).alias("week_of_year"),
        (F.weekday(day) + 1).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        (F.weekday(day) >= 5).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )
