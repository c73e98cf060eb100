"""Jobs over the stored event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.functions.contract import FEATURE_COLUMNS, FEATURES
from netvigil.functions.numbers import finite_number_columns
from netvigil.operators import events as ev
from netvigil.operators.attacks import nearest_attacks
from netvigil.operators.datasets import clean_rows
from netvigil.operators.features import feature_vector, vector_is_finite
from netvigil.operators.models import log_odds_column, mlp_from_table, mlp_score_column, scaler_from_table, standardized_columns
from netvigil.operators.scoring import ensemble_flags
from netvigil.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_events")


def recent_events(spark: SparkSession, data_dir: str, only_anomaly: bool = False, limit: int = 100) -> DataFrame:
    """The newest stored events, optionally anomalies only."""
    return ev.recent(_events(spark, data_dir), only_anomaly, limit)


def hourly_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and anomalies per UTC hour of event time and sensor."""
    return ev.hourly_counts(_events(spark, data_dir))


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous events of each source grouped into incidents half an hour or more apart."""
    return ev.incidents(_events(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of stored events per day and sensor, compared with the deployed scaler's training figures."""
    return ev.drift(_events(spark, data_dir), read_table(spark, data_dir, "scaler_params"))


def ensemble_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier, forest and combined flags recomputed from stored scores."""
    mlp_anom, iso_anom, is_anom = ensemble_flags(F.col("mlp_score"), F.col("iso_score"))
    return _events(spark, data_dir).select(
        "id", mlp_anom.alias("mlp_anom"), iso_anom.alias("iso_anom"), is_anom.alias("is_anomaly")
    )


def stored_feature_rows(events: DataFrame, keep: list[str]) -> DataFrame:
    """The 34 features of stored events from their saved JSON (exact keys, safe numbers)."""
    m = F.from_json(F.col("features_json"), "map<string,string>")
    picked = events.select(*keep, *[F.try_element_at(m, F.lit(f)).alias(c) for f, c in zip(FEATURES, FEATURE_COLUMNS)])
    return finite_number_columns(picked, list(FEATURE_COLUMNS), keep, booleans=True)


def rescore_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events scored again with the deployed models; flags decisions that change."""
    model = mlp_from_table(read_table(spark, data_dir, "mlp_weights"))
    scaler = scaler_from_table(read_table(spark, data_dir, "scaler_params"))
    rows = stored_feature_rows(_events(spark, data_dir), ["id", "iso_anom", "is_anomaly"])
    vec = F.array(*[F.col(c).cast("float").cast("double") for c in FEATURE_COLUMNS])
    scored = rows.select("id", "iso_anom", "is_anomaly", mlp_score_column(model, scaler, vec).alias("new_score"))
    new_anom = scored.new_score >= F.lit(0.5)
    out = scored.select(
        "id",
        "new_score",
        new_anom.alias("new_anom"),
        (new_anom | F.coalesce(F.col("iso_anom"), F.lit(False))).alias("new_is_anomaly"),
        "is_anomaly",
    )
    return out.select("id", "new_score", "new_anom", "new_is_anomaly", (F.col("new_is_anomaly") != F.col("is_anomaly")).alias("changed"))


def incident_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured packets behind every incident, for an analyst to inspect."""
    return ev.incident_packets(_events(spark, data_dir), read_table(spark, data_dir, "packets"))


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature contributes to the classifier's alarms: its log odds with and without the feature.

    Without a feature means with its training mean.  It is decisive if there would be
    no alarm then.  Events whose vector is not finite in single precision are left out.
    """
    model = mlp_from_table(read_table(spark, data_dir, "mlp_weights"))
    scaler = scaler_from_table(read_table(spark, data_dir, "scaler_params"))
    rows = stored_feature_rows(_events(spark, data_dir).where("mlp_anom"), ["id"]).select("id", feature_vector().alias("x"))
    x = F.col("x").cast("array<double>")
    odds = rows.where(vector_is_finite(F.col("x"))).select("id", x.alias("x"), log_odds_column(model, scaler, x).alias("odds"))
    entries = F.arrays_zip(F.array(*[F.lit(f) for f in FEATURES]).alias("feature"), F.col("x").alias("value"), F.slice("odds", 2, len(FEATURES)).alias("log_odds_without"))
    found = odds.select(F.col("id").alias("event_id"), F.col("odds")[0].alias("log_odds"), F.inline(entries))
    decisive = (F.col("log_odds") >= 0) & (F.col("log_odds_without") < 0)
    return found.select("event_id", "feature", "value", "log_odds", "log_odds_without", decisive.alias("decisive"))


def name_attack_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely attack kind of every stored anomaly: the label of the most similar labelled attack flow."""
    scaler = scaler_from_table(read_table(spark, data_dir, "scaler_params"))
    vector = F.array(*standardized_columns(scaler)).alias("x")
    saved = [value.alias(c) for c, value in zip(FEATURE_COLUMNS, ev.saved_values(list(FEATURES)))]
    anomalies = _events(spark, data_dir).where("is_anomaly").select(F.col("id").alias("event_id"), *saved).select("event_id", vector)
    known = clean_rows(read_table(spark, data_dir, "labeled_csv_lines")).where("subset = 'attack' and label <> 'nan'")
    return nearest_attacks(anomalies, known.select("label", vector))


# Reference SQL (DuckDB dialect, tables as views under their names).
RECENT_EVENTS_SQL = """
SELECT * FROM flow_events ORDER BY event_time DESC, id DESC LIMIT 100
"""

HOURLY_ANOMALY_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour, sensor_name,
       count(*)::BIGINT AS events,
       count(*) FILTER (WHERE is_anomaly)::BIGINT AS anomalies,
       count(DISTINCT src_ip)::BIGINT AS distinct_sources,
       avg(mlp_score) AS mean_score
FROM flow_events GROUP BY ALL
"""

ENSEMBLE_DECISION_SQL = """
SELECT id,
       coalesce(mlp_score >= 0.5, false) AS mlp_anom,
       CASE WHEN iso_score IS NULL THEN NULL ELSE iso_score < -0.1 END AS iso_anom,
       coalesce(mlp_score >= 0.5, false) OR coalesce(iso_score < -0.1, false) AS is_anomaly
FROM flow_events
"""

ANOMALY_INCIDENTS_SQL = """
WITH gaps AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY src_ip ORDER BY event_time) >= INTERVAL 30 MINUTE, true) AS fresh
  FROM flow_events WHERE is_anomaly
), numbered AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY src_ip ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS incident FROM gaps
)
SELECT src_ip, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(DISTINCT dst_ip) AS targets, count(DISTINCT dst_port) AS target_ports,
       max(mlp_score) FILTER (WHERE NOT isnan(mlp_score)) AS max_score
FROM numbered GROUP BY src_ip, incident
"""

FEATURE_DRIFT_SQL = """
WITH saved AS (
  SELECT e.event_time, e.sensor_name, s.*, json_extract(e.features_json, '$."' || s.feature || '"') AS sent
  FROM flow_events e CROSS JOIN scaler_params s
), valued AS (
  SELECT *, CASE WHEN json_type(sent) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') AND isfinite(sent::DOUBLE)
                 THEN sent::DOUBLE ELSE 0 END AS value
  FROM saved
)
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, sensor_name, feature, count(*) AS events,
       avg(value) AS live_mean, stddev_pop(value) AS live_stddev, avg((value = 0)::INT) AS zero_share,
       (avg(value) - any_value(mean)) / any_value(if(scale = 0, 1, scale)) AS shift,
       stddev_pop(value) / any_value(if(scale = 0, 1, scale)) AS spread
FROM valued GROUP BY ALL
"""

INCIDENT_PACKETS_SQL = f"""
WITH incidents AS ({ANOMALY_INCIDENTS_SQL})
SELECT DISTINCT i.src_ip AS incident_ip, i.started_at, p.packet_id, p.ts, p.src_ip = i.src_ip AS sent,
       CASE WHEN p.src_ip = i.src_ip THEN p.dst_ip ELSE p.src_ip END AS peer_ip, p.size
FROM incidents i JOIN packets p ON i.src_ip IN (p.src_ip, p.dst_ip)
 AND p.ts BETWEEN i.started_at AND i.ended_at + INTERVAL 300 SECOND
"""
