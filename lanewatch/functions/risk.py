"""SQL expressions that map an anomaly score to an anomaly flag and a risk level.

An anomaly score is the forest's raw score minus the decision threshold, so anomalies are below 0.
"""

# Expected fraction of anomalous orders.
CONTAMINATION = 0.05

# A row gets the first risk level whose threshold is strictly above its anomaly score.
RISK_THRESHOLDS = {"HIGH": -0.15, "MEDIUM": -0.08, "LOW": 0.0}
NORMAL = "NORMAL"
RISK_LEVELS = (*RISK_THRESHOLDS, NORMAL)


def is_anomaly(anomaly_score: str) -> str:
    """Return 1 for a negative score, else 0. Rows exactly at the threshold are not flagged."""
    return f"int({anomaly_score} < 0)"


def risk_level(anomaly_score: str) -> str:
    """Return HIGH, MEDIUM or LOW for a flagged row, else NORMAL."""
    when_clauses = (
        f"WHEN {anomaly_score} < {threshold}D THEN '{level}'"
        for level, threshold in RISK_THRESHOLDS.items()
    )
    return f"CASE {' '.join(when_clauses)} ELSE '{NORMAL}' END"
