"""Data sources: the message hub, stored tables, and streaming replays of stored tables."""
