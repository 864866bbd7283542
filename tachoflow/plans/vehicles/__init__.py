"""Per-vehicle time series analytics: trips, episodes, change detection and usage."""
