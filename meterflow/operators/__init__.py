"""DataFrame-in, DataFrame-out operators over consumption, telemetry and tickets."""
