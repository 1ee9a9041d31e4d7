"""Models other than the forest: normal ranges, anomaly clustering and late-delivery prediction."""
