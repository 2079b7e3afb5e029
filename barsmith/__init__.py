"""barsmith: daily price bars on Spark.

Turns landed JSON quote responses into typed open/high/low/close/volume bars,
upserts them idempotently (batch, replay or stream), derives moving averages,
Bollinger bands, relative strength index and volatility per symbol, runs the
not-null quality checks and keeps type-2 history of the results.

Everything is expressed with DataFrame operations so that Catalyst plans the
work: scans prune columns and push filters, per-response checks run inside
the parsing projection, and every window is partitioned by symbol and ordered
by date.
"""

__version__ = "0.1.0"
