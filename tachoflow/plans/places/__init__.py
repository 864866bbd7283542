"""Geospatial jobs: traffic, low-speed zones, travel times and GPS tracks for maps."""
