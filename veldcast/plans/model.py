"""The warehouse layers of one data folder, derived lazily.

``WeatherModel`` wires the operators together: dimension from the location
list, typed and validated envelopes, quarantine, bronze, silver and gold.
Every property is a lazy DataFrame; nothing is computed until an action,
so a report only pays for the layers it reads; one that reads most of them
starts from ``stored()``.  The batch jobs in
``plans.jobs`` write the same layers to storage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veldcast.operators import bronze, dimension, envelopes, gold, silver
from veldcast.plans import jobs
from veldcast.sources import archive
from veldcast.sources.tables import Inputs


class WeatherModel:
    """Lazy bronze, silver and gold layers over the landed tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, loaded_at=None):
        self.spark = spark
        self.inputs = Inputs(spark, folder)
        self.loaded_at = loaded_at

    def stored(self) -> WeatherModel:
        """This model with its typed forecasts and silver tables stored for the run.

        For reports that read many layers: each would otherwise validate the
        envelopes and group the hours again.
        """
        for layer in ("forecast_typed", "hourly", "daily"):
            setattr(self, layer, jobs.stage(self.spark, getattr(self, layer)))
        return self

    # ------------------------------------------------------------ dimension
    @cached_property
    def dim(self) -> DataFrame:
        return dimension.seed_dimension(self.inputs.places, created_at=self.loaded_at)

    @cached_property
    def lookup(self) -> DataFrame:
        return dimension.lookup_side(self.dim)

    # ------------------------------------------------------------ envelopes
    @cached_property
    def forecast_typed(self) -> DataFrame:
        return envelopes.type_envelopes(self.inputs.forecast_envelopes, self.lookup, "forecast")

    @cached_property
    def archive_parsed(self) -> DataFrame:
        return archive.parse_bodies(self.inputs.archive_responses)

    @cached_property
    def archive_typed(self) -> DataFrame:
        shaped = archive.as_envelopes(self.archive_parsed)
        return envelopes.type_envelopes(
            shaped,
            self.lookup,
            "archive",
            pre_reject=F.col("_pre_reject"),
            hourly_json=F.col("_hourly_json"),
            daily_json=F.col("_daily_json"),
        )

    @cached_property
    def history_typed(self) -> DataFrame:
        return self.forecast_typed.unionByName(self.archive_typed)

    @cached_property
    def forecast_accepted(self) -> DataFrame:
        return envelopes.accepted(self.forecast_typed)

    @cached_property
    def quarantine(self) -> DataFrame:
        return envelopes.quarantine_rows(self.forecast_typed)

    # ------------------------------------------------------------ bronze
    @cached_property
    def bronze_hourly(self) -> DataFrame:
        return bronze.bronze_hourly(self.forecast_accepted)

    @cached_property
    def bronze_daily(self) -> DataFrame:
        return bronze.bronze_daily(self.forecast_accepted)

    # ------------------------------------------------------------ silver
    @cached_property
    def hourly(self) -> DataFrame:
        return silver.silver_hourly(self.forecast_typed, self.loaded_at)

    @cached_property
    def daily(self) -> DataFrame:
        return silver.silver_daily(self.forecast_typed, self.loaded_at)

    @cached_property
    def history_hourly(self) -> DataFrame:
        return silver.silver_hourly(self.history_typed, self.loaded_at)

    @cached_property
    def history_daily(self) -> DataFrame:
        return silver.silver_daily(self.history_typed, self.loaded_at)

    # ------------------------------------------------------------ gold
    @cached_property
    def daily_summary(self) -> DataFrame:
        return gold.daily_summary(self.hourly)

    @cached_property
    def province_summary(self) -> DataFrame:
        return gold.province_summary(self.hourly)

    @cached_property
    def city_comparison(self) -> DataFrame:
        return gold.city_comparison(self.hourly, self.daily)

    @cached_property
    def hottest_municipalities(self) -> DataFrame:
        return gold.hottest_municipalities(self.daily)

    @cached_property
    def rainiest_municipalities(self) -> DataFrame:
        return gold.rainiest_municipalities(self.daily)

    @cached_property
    def weekly_trends(self) -> DataFrame:
        return gold.weekly_trends(self.daily)

    def tables(self) -> dict[str, DataFrame]:
        """Warehouse objects by qualified name, as the quality checks address them."""
        return {
            "bronze.raw_weather_hourly": self.bronze_hourly,
            "bronze.raw_weather_daily": self.bronze_daily,
            "silver.dim_municipalities": self.dim,
            "silver.weather_hourly": self.hourly,
            "silver.weather_daily": self.daily,
            "gold.daily_summary": self.daily_summary,
            "gold.province_summary": self.province_summary,
            "gold.hottest_municipalities": self.hottest_municipalities,
            "gold.rainiest_municipalities": self.rainiest_municipalities,
            "gold.weekly_trends": self.weekly_trends,
            "gold.city_comparison": self.city_comparison,
        }
