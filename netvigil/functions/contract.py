"""The 34-feature data contract shared by capture, serving, training and storage.

Order matters: the classifier's first layer and the scaler are indexed by
position in this list.
"""

from __future__ import annotations

import re

# The 34 contract features, in model input order (position 1 to 34).
FEATURES: tuple[str, ...] = (
    "Packet Length Std",
    "Total Length of Bwd Packets",
    "Subflow Bwd Bytes",
    "Destination Port",
    "Packet Length Variance",
    "Bwd Packet Length Mean",
    "Avg Bwd Segment Size",
    "Bwd Packet Length Max",
    "Init_Win_bytes_backward",
    "Total Length of Fwd Packets",
    "Subflow Fwd Bytes",
    "Init_Win_bytes_forward",
    "Average Packet Size",
    "Packet Length Mean",
    "Max Packet Length",
    "Fwd Packet Length Max",
    "Flow IAT Max",
    "Bwd Header Length",
    "Flow Duration",
    "Fwd IAT Max",
    "Fwd Header Length",
    "Fwd IAT Total",
    "Fwd IAT Mean",
    "Flow IAT Mean",
    "Flow Bytes/s",
    "Bwd Packet Length Std",
    "Subflow Bwd Packets",
    "Total Backward Packets",
    "Fwd Packet Length Mean",
    "Avg Fwd Segment Size",
    "Bwd Packet Length Min",
    "Flow Packets/s",
    "Fwd Packets/s",
    "Bwd Packets/s",
)

# Alternative spellings exporters use for some features, in priority order.
ALIASES: dict[str, tuple[str, ...]] = {
    "Destination Port": ("Dst Port", "Dest Port"),
    "Total Backward Packets": ("Total Bwd Packets", "Tot Bwd Pkts"),
    "Total Length of Fwd Packets": ("Total Length of Forward Packets", "TotLen Fwd Pkts"),
    "Total Length of Bwd Packets": ("Total Length of Backward Packets", "TotLen Bwd Pkts"),
    "Flow Bytes/s": ("FlowBytes/s",),
    "Flow Packets/s": ("FlowPackets/s",),
    "Fwd Packets/s": ("FwdPackets/s",),
    "Bwd Packets/s": ("BwdPackets/s",),
    "Init_Win_bytes_forward": ("Init Win bytes forward",),
    "Init_Win_bytes_backward": ("Init Win bytes backward",),
}

# Candidate keys for flow metadata, in priority order.
META_CANDIDATES: dict[str, tuple[str, ...]] = {
    "event_time": ("Timestamp", "Flow Start Time", "Start Time", "time", "Time"),
    "src_ip": ("Source IP", "Src IP", "src_ip", "src"),
    "dst_ip": ("Destination IP", "Dst IP", "dest_ip", "dst"),
    "src_port": ("Source Port", "Src Port", "src_port"),
    "dst_port": ("Destination Port", "Dst Port", "dest_port"),
    "proto": ("Protocol", "proto"),
}

META_FIELDS: tuple[str, ...] = ("event_time", "src_ip", "dst_ip", "src_port", "dst_port", "proto")

DEFAULT_IP = "0.0.0.0"
LABEL = "Label"
BENIGN = "BENIGN"
# Attack kinds kept out of training so that evaluation measures unseen attacks.
HELD_OUT_LABELS: tuple[str, ...] = ("DoS slowloris", "DoS Slowhttptest", "Bot")

MLP_THRESHOLD = 0.5
FOREST_THRESHOLD = -0.1


def column_name(feature: str) -> str:
    """Snake-case column name of a contract feature: lower case, '/s' as '_per_s'."""
    return re.sub(r"\s+", "_", feature.lower().replace("/s", "_per_s"))


FEATURE_COLUMNS: tuple[str, ...] = tuple(column_name(f) for f in FEATURES)


def candidates(feature: str) -> tuple[str, ...]:
    """The contract name followed by its aliases."""
    return (feature,) + ALIASES.get(feature, ())
