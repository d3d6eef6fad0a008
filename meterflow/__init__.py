"""meterflow: electricity-meter analytics on Spark DataFrames.

The library cleans and profiles daily consumption exports, derives per-consumer
features, augments and balances training sets, screens consumers for theft with
z-scores and a random forest, bills register reads, and turns raw telemetry into
meter state, alerts, logs, grid indicators and fault-ticket views. Every operator
is a DataFrame-in, DataFrame-out function; the jobs in ``meterflow.plans`` read
the source tables from a folder and compose those operators.
"""

__version__ = "0.1.0"
