"""DataFrame -> DataFrame operators: features, scoring rules, evaluation, drift, canary, telemetry."""
