"""Data quality jobs that report missing, invalid and late records between the hub and silver."""
