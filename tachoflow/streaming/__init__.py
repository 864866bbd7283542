"""Structured Streaming jobs. Watermarks, checkpoints and triggers are confined to this layer."""
