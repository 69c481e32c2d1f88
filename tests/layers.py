"""Lazy layers over in-memory test rows (the same wiring as the data-folder model)."""

from __future__ import annotations

from veldcast.operators import bronze, dimension, envelopes, gold, silver


class Layers:
    def __init__(self, env_df, places_df):
        self.dim = dimension.seed_dimension(places_df)
        self.typed = envelopes.type_envelopes(env_df, dimension.lookup_side(self.dim))
        self.ok = envelopes.accepted(self.typed)
        self.hourly = silver.silver_hourly(self.typed)
        self.daily = silver.silver_daily(self.typed)
        self.bronze_hourly = bronze.bronze_hourly(self.ok)
        self.bronze_daily = bronze.bronze_daily(self.ok)
        self.quarantine = envelopes.quarantine_rows(self.typed)

    def summary(self):
        return gold.daily_summary(self.hourly)
