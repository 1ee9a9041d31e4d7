"""Isolation forest on Spark: feature preparation, training, scoring and anomaly flagging."""
