"""Vehicle telemetry on Spark: builds bronze, silver and gold tables, views and reports from hub messages."""

from tachoflow.rules import Rules
from tachoflow.session import build_session
from tachoflow.sources.hub import Hub
from tachoflow.streaming.pipeline import Pipeline

__all__ = ["Hub", "Pipeline", "Rules", "build_session"]
