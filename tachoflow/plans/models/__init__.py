"""Jobs that train and apply fleet-wide models."""
