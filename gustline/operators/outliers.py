"""Daily statistics and z-score outlier detection for a single measure."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.stats import stable_std
from gustline.operators import skew
from gustline.operators.series import Series


@dataclass(frozen=True)
class SigmaRule:
    """Flags readings whose `value` is more than `sigmas` standard deviations from the daily mean.

    The daily statistics are named `min_<label>`, `max_<label>`, `avg_<label>` and `std_<label>`.
    They ignore null values, while `reading_count` counts every row.
    """

    series: Series
    value: str
    label: str
    sigmas: float = 2.0

    def _statistic(self, stat: str) -> Column:
        return F.col(f"{stat}_{self.label}")

    def _aggregates(self) -> dict[str, Column]:
        agg_funcs = {"min": F.min, "max": F.max, "avg": F.avg, "std": F.stddev_samp}
        value_stats = {
            f"{stat}_{self.label}": agg(self.value) for stat, agg in agg_funcs.items()
        }
        return {**value_stats, "reading_count": F.count("*")}

    def _settle(self, rows: DataFrame) -> DataFrame:
        std = stable_std(*map(self._statistic, ("std", "min", "max")))
        return rows.withColumn(f"std_{self.label}", std)

    def daily_statistics(self, rows: DataFrame) -> DataFrame:
        """Return one row of statistics per series and day."""
        aggregates = [agg.alias(name) for name, agg in self._aggregates().items()]
        return self._settle(rows.groupBy(*self.series.day).agg(*aggregates))

    def merge_statistics(self, partial_stats: DataFrame) -> DataFrame:
        """Merge up to two partial `daily_statistics` rows per day, assuming no null values."""
        count = F.col("reading_count")
        mean = self._statistic("avg")
        std = self._statistic("std")
        between_group_ss = (
            (F.max(mean) - F.min(mean)) ** 2
            * F.max(count)
            * F.min(count)
            / F.sum(count)
        )
        sum_of_squares = (
            F.sum(F.coalesce(std * std * (count - 1), F.lit(0.0))) + between_group_ss
        )
        merged = {
            "min": F.min(self._statistic("min")),
            "max": F.max(self._statistic("max")),
            "avg": F.sum(mean * count) / F.sum(count),
            "std": F.sqrt(F.try_divide(sum_of_squares, F.sum(count) - 1)),
        }
        merged = [value.alias(f"{stat}_{self.label}") for stat, value in merged.items()]
        days = partial_stats.groupBy(*self.series.day)
        return self._settle(days.agg(*merged, F.sum(count).alias("reading_count")))

    def is_anomaly(self) -> Column:
        """Return the anomaly flag for a row that already has its daily statistics.

        The flag is false on a day with one value, null for a row with a null value, and false on
        a day with constant values, whose mean may differ from them due to rounding.
        """
        value = F.col(self.value)
        std = self._statistic("std")
        is_outlier = (std > 0) & (
            F.abs(value - self._statistic("avg")) > self.sigmas * std
        )
        return F.when(std.isNull(), False).when(value.isNotNull(), is_outlier)

    def flag(self, rows: DataFrame) -> DataFrame:
        """Add the daily statistics and `is_anomaly` to every row."""
        unit, day_keys = self.series.unit, self.series.day
        with_stats = skew.with_group_values(rows, unit, day_keys, **self._aggregates())
        return self._settle(with_stats).withColumn("is_anomaly", self.is_anomaly())

    def unflag(self, flagged: DataFrame) -> DataFrame:
        """Drop the columns added by `flag` and `tally`."""
        return flagged.drop(
            *self._aggregates(), "is_anomaly", "anomaly_count", "opens_day"
        )

    def tally(self, flagged: DataFrame) -> DataFrame:
        """Add the daily `anomaly_count` to flagged rows and mark each day's first as `opens_day`.

        Timestamps must be unique within a series. The summary and anomalies then need only a filter.
        """
        time = F.col(self.series.time)
        count = F.count_if("is_anomaly")
        with_counts = skew.with_group_values(
            flagged,
            self.series.unit,
            self.series.day,
            anomaly_count=count,
            _first=F.min(time),
        )
        return with_counts.withColumn("opens_day", time == F.col("_first")).drop(
            "_first"
        )

    def tallied_summary(self, tallied: DataFrame) -> DataFrame:
        """Compute `summary` from the output of `tally`, without a shuffle."""
        days = tallied.filter("opens_day")
        return days.select(*self.series.day, *self._aggregates(), "anomaly_count")

    def tallied_anomalies(self, tallied: DataFrame) -> DataFrame:
        """Compute `anomalies` from the output of `tally`, without a shuffle."""
        trailing_columns = ["anomaly_count", "is_anomaly"]
        return tallied.filter("is_anomaly").select(
            *tallied.drop("opens_day", *trailing_columns).columns, *trailing_columns
        )

    def anomaly_counts(self, flagged: DataFrame) -> DataFrame:
        """Aggregate flagged rows into an `anomaly_count` per series and day."""
        days = flagged.groupBy(*self.series.day)
        return days.agg(F.count_if("is_anomaly").alias("anomaly_count"))

    def summary(self, flagged: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return one row per series and day with statistics, `anomaly_count` and `extra_aggs`."""
        return flagged.groupBy(*self.series.day).agg(
            *[F.first(name).alias(name) for name in self._aggregates()],
            F.count_if("is_anomaly").alias("anomaly_count"),
            *extra_aggs,
        )

    def anomalies(self, flagged: DataFrame) -> DataFrame:
        """Return the rows flagged as anomalies, each with its daily `anomaly_count`."""
        anomaly_rows = flagged.filter("is_anomaly").drop("is_anomaly")
        unit, day_keys = self.series.unit, self.series.day
        with_counts = skew.with_group_values(
            anomaly_rows, unit, day_keys, anomaly_count=F.count("*")
        )
        return with_counts.withColumn("is_anomaly", F.lit(True))
