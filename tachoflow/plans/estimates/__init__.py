"""Approximate fleet-wide aggregates from fixed-size sketches, built independently per task and then merged."""
