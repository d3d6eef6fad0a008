"""Queries behind the alert, log, ticket and consumer screens, over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import alerts, consumer, faults
from meterflow.sources.tables import read_table


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All alerts newest first with display defaults."""
    return alerts.alert_feed(read_table(spark, data_dir, "alerts"))


def unread_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unread alerts newest first."""
    return alerts.alert_feed(read_table(spark, data_dir, "alerts"), unread_only=True).drop("is_read")


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unread, theft and fault alert counts."""
    return alerts.alert_counts(read_table(spark, data_dir, "alerts"))


def meter_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's log history newest first."""
    return alerts.meter_log_history(read_table(spark, data_dir, "meter_logs"))


def meter_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter log counts, mean load and activity."""
    return alerts.meter_log_stats(read_table(spark, data_dir, "meter_logs"),
                                  read_table(spark, data_dir, "meter_state"))


def pending_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operator's pending-ticket queue."""
    return faults.pending_faults(read_table(spark, data_dir, "fault_tickets"))


def resolved_fault_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved tickets grouped per unarchived meter."""
    return faults.resolved_fault_groups(read_table(spark, data_dir, "fault_tickets"),
                                        read_table(spark, data_dir, "fault_archive"))


def resolved_fault_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved tickets of each unarchived meter, latest first."""
    return faults.resolved_fault_history(read_table(spark, data_dir, "fault_tickets"),
                                         read_table(spark, data_dir, "fault_archive"))


def meter_action_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fault action each meter's consumer sees."""
    return faults.meter_action_state(read_table(spark, data_dir, "meter_state"),
                                     read_table(spark, data_dir, "fault_tickets"))


def usage_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing periods per meter, newest first."""
    return consumer.usage_statements(read_table(spark, data_dir, "usage_history"))


def usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest three billing periods per meter as bars."""
    return consumer.usage_trend(read_table(spark, data_dir, "usage_history"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile cards for every app user."""
    return consumer.user_profiles(read_table(spark, data_dir, "app_users"),
                                  read_table(spark, data_dir, "meter_state"))
