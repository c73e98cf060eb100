"""Firewall response jobs over the action log, stored events and installed rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.operators import blocklist as bl
from netvigil.operators import events as ev
from netvigil.sources.tables import read_table


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "firewall_actions")


def current_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses currently blocked and the id of the action that decided each."""
    return bl.blocklist(_actions(spark, data_dir))


def blocklist_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log cursor: the largest action id, ignored actions included."""
    return bl.log_cursor(_actions(spark, data_dir))


def blocklist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions that change an address's state, as firewall rule additions and deletions."""
    return bl.changes(_actions(spark, data_dir))


def reconcile_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocked addresses missing from the installed-rule snapshot."""
    return bl.missing_rules(current_blocklist(spark, data_dir), read_table(spark, data_dir, "installed_rules"))


def actions_after_cursor(spark: SparkSession, data_dir: str, last_id: int = 1000) -> DataFrame:
    """Actions logged after ``last_id``, in id order."""
    return bl.after_cursor(_actions(spark, data_dir), last_id)


def auto_block_actions(spark: SparkSession, data_dir: str, action: str = "BLOCK") -> DataFrame:
    """Block commands auto-block issues for stored anomalous events."""
    return bl.auto_block(read_table(spark, data_dir, "flow_events"), action)


def blocklist_after_auto_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blocklist once auto-block actions for all anomalous events follow the existing log.

    New actions sort after every existing id, in event id order; their
    deciding id is null since they have no id yet.
    """
    existing = _actions(spark, data_dir).select(
        "src_ip", "action_type", "id", F.struct(F.lit(0).alias("batch"), F.col("id").alias("seq")).alias("__ord")
    )
    new = auto_block_actions(spark, data_dir).select(
        "src_ip",
        "action_type",
        F.lit(None).cast("long").alias("id"),
        F.struct(F.lit(1).alias("batch"), F.col("event_id").alias("seq")).alias("__ord"),
    )
    return bl.blocklist(existing.unionByName(new), order=F.col("__ord"))


def blocked_sources_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored event activity of every currently blocked address."""
    return ev.source_activity(current_blocklist(spark, data_dir), read_table(spark, data_dir, "flow_events"))


def blocklist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of blocked addresses after every firewall action."""
    return bl.history(_actions(spark, data_dir))


def events_while_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events whose source was under a block when they happened."""
    return bl.passed_while_blocked(read_table(spark, data_dir, "flow_events"), _actions(spark, data_dir))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# exactly what each job returns; the test suite compares the jobs with it.
CURRENT_BLOCKLIST_SQL = """
WITH counted AS (
  SELECT src_ip, id, upper(action_type) AS act FROM firewall_actions
  WHERE upper(action_type) IN ('BLOCK', 'UNBLOCK')
), last AS (
  SELECT src_ip, arg_max(act, id) AS act, max(id) AS deciding_id FROM counted GROUP BY src_ip
)
SELECT src_ip, deciding_id FROM last WHERE act = 'BLOCK'
"""

BLOCKLIST_CHANGES_SQL = """
WITH counted AS (
  SELECT id, src_ip, upper(action_type) AS act FROM firewall_actions
  WHERE upper(action_type) IN ('BLOCK', 'UNBLOCK')
), with_prev AS (
  SELECT id, src_ip, act,
         coalesce(lag(act) OVER (PARTITION BY src_ip ORDER BY id), 'UNBLOCK') AS prev
  FROM counted
)
SELECT id, src_ip, CASE WHEN act = 'BLOCK' THEN 'add' ELSE 'delete' END AS change
FROM with_prev WHERE act <> prev
"""

RECONCILE_RULES_SQL = f"""
WITH blocked AS ({CURRENT_BLOCKLIST_SQL})
SELECT src_ip FROM blocked WHERE src_ip NOT IN (SELECT src_ip FROM installed_rules)
"""

ACTIONS_AFTER_CURSOR_SQL = """
SELECT id, src_ip, action_type, target, description, created_at
FROM firewall_actions WHERE id > 1000 ORDER BY id
"""

AUTO_BLOCK_ACTIONS_SQL = """
SELECT id AS event_id, src_ip, 'BLOCK' AS action_type, 'iptables' AS target,
       'Auto-block triggered by anomaly verdict' AS description
FROM flow_events WHERE is_anomaly AND length(src_ip) > 0
"""

BLOCKLIST_AFTER_AUTO_BLOCK_SQL = """
WITH log AS (
  SELECT src_ip, upper(action_type) AS act, 0 AS batch, id AS seq, id FROM firewall_actions
  UNION ALL
  SELECT src_ip, 'BLOCK', 1, id, NULL FROM flow_events WHERE is_anomaly AND length(src_ip) > 0
), last AS (
  SELECT src_ip, arg_max(act, batch * 4611686018427387904 + seq) AS act,
         nullif(arg_max(coalesce(id, -1), batch * 4611686018427387904 + seq), -1) AS deciding_id
  FROM log WHERE act IN ('BLOCK', 'UNBLOCK') GROUP BY src_ip
)
SELECT src_ip, deciding_id FROM last WHERE act = 'BLOCK'
"""

BLOCKED_SOURCES_ACTIVITY_SQL = f"""
WITH blocked AS ({CURRENT_BLOCKLIST_SQL})
SELECT b.src_ip,
       count(e.id)::BIGINT AS events,
       count(e.id) FILTER (WHERE e.is_anomaly)::BIGINT AS anomalies,
       min(e.event_time) AS first_seen,
       max(e.event_time) AS last_seen,
       max(e.mlp_score) AS max_score
FROM blocked b LEFT JOIN flow_events e ON e.src_ip = b.src_ip
GROUP BY b.src_ip
"""

BLOCKLIST_HISTORY_SQL = f"""
WITH steps AS ({BLOCKLIST_CHANGES_SQL})
SELECT a.id, a.created_at,
       (sum(CASE s.change WHEN 'add' THEN 1 WHEN 'delete' THEN -1 ELSE 0 END) OVER (ORDER BY a.id))::BIGINT AS blocked
FROM firewall_actions a LEFT JOIN steps s ON s.id = a.id
"""

EVENTS_WHILE_BLOCKED_SQL = """
WITH decided AS (
  SELECT e.id AS event_id, e.src_ip, e.event_time, e.is_anomaly, max(a.id) AS block_id
  FROM flow_events e JOIN firewall_actions a
    ON a.src_ip = e.src_ip AND a.created_at <= e.event_time AND upper(a.action_type) IN ('BLOCK', 'UNBLOCK')
  GROUP BY ALL
)
SELECT d.*, (epoch_us(d.event_time) - epoch_us(a.created_at)) / 1e6 AS seconds_since_block
FROM decided d JOIN firewall_actions a ON a.id = d.block_id WHERE upper(a.action_type) = 'BLOCK'
"""
