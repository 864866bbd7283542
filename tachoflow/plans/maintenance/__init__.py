"""Batch jobs that rebuild, repair, validate and clean up the tables written by the streams."""
