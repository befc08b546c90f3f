"""Models that impute missing catalogue values and detect anomalies in the change feed."""
