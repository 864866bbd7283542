"""Streaming jobs that monitor the fleet and its gateways for dashboards and alerts."""
