"""Streaming alerts for engine and gateway health."""

from pyspark.sql import DataFrame, SparkSession

from tachoflow.session import new_workspace
from tachoflow.sources.tables import (
    BRONZE_READINGS,
    SILVER_READINGS,
    STORED_SPEED,
    STORED_TEMP,
    read_parquet_dir,
)
from tachoflow.streaming.cooling import hot_while_slow
from tachoflow.streaming.overheat import OverheatAlerts
from tachoflow.streaming.reject_rates import RejectRates
from tachoflow.streaming.runner import Runner
from tachoflow.streaming.silences import GatewayOutages


def overheat_alert_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Raise one alert when an engine stays hot for three readings, and clear it only below 95 degrees."""
    base_path = work_dir or new_workspace(spark, "overheat")
    alerts = OverheatAlerts(spark, f"{base_path}/overheat")
    alerts.start(
        Runner(base_path), SILVER_READINGS.stream(spark, data_dir)
    ).awaitTermination()
    return alerts.read()


def hot_while_slow_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join the gold temperature and speed streams to detect engines running hot at low speed."""
    base_path = work_dir or new_workspace(spark, "cooling")
    output_path = f"{base_path}/hot_while_slow"
    alerts = hot_while_slow(
        STORED_TEMP.stream(spark, data_dir), STORED_SPEED.stream(spark, data_dir)
    )
    Runner(base_path).to_files(
        "hot_while_slow_stream", alerts, output_path
    ).awaitTermination()
    return read_parquet_dir(spark, output_path, alerts.schema)


def producer_silence_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report gateway outages (no data for over ten minutes) and their recovery times."""
    base_path = work_dir or new_workspace(spark, "silences")
    outages = GatewayOutages(spark, f"{base_path}/silences")
    outages.start(
        Runner(base_path), BRONZE_READINGS.stream(spark, data_dir)
    ).awaitTermination()
    return outages.read()


def reject_rate_alert_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert when a gateway delivers at least ten rows in a five-minute window and most fail validation."""
    base_path = work_dir or new_workspace(spark, "reject-rates")
    reject_rates = RejectRates(spark, f"{base_path}/reject_rates")
    reject_rates.start(
        Runner(base_path), BRONZE_READINGS.stream(spark, data_dir)
    ).awaitTermination()
    return reject_rates.alerts()
