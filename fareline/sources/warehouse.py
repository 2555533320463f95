"""Paths of the tables, models and reports shared between batch jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Warehouse:
    """Output paths under a single root directory."""

    root: str

    @property
    def cleaned_trips(self) -> str:
        return f"{self.root}/cleaned_trips"

    @property
    def borough_summary(self) -> str:
        return f"{self.root}/borough_summary"

    @property
    def zone_metrics(self) -> str:
        return f"{self.root}/zone_metrics"

    @property
    def integrated_data(self) -> str:
        return f"{self.root}/integrated_data"

    @property
    def weather_stats(self) -> str:
        return self.report("weather_stats")

    @property
    def weather_model(self) -> str:
        return f"{self.root}/weather_model"

    @property
    def tuned_forest(self) -> str:
        return f"{self.root}/tuned_forest"

    @property
    def route_distances(self) -> str:
        return f"{self.root}/route_distances"

    @property
    def price_grid(self) -> str:
        return f"{self.root}/price_grid"

    @property
    def refresh_progress(self) -> str:
        return f"{self.root}/refresh_progress.json"

    @property
    def demand_models(self) -> str:
        return f"{self.root}/demand_models"

    @property
    def demand_forecasts(self) -> str:
        return f"{self.root}/demand_forecasts"

    @property
    def retraining_progress(self) -> str:
        return f"{self.root}/retraining/progress.json"

    def promoted_model(self, month: str) -> str:
        return f"{self.root}/retraining/{month}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def fare_model(self, name: str) -> str:
        return f"{self.root}/fare_models/{name}"

    def quote_model(self, name: str) -> str:
        return f"{self.root}/quote_models/{name}"
