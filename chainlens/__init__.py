"""Spark jobs for intraday option-chain collection data.

The library turns archived option-chain pages into typed snapshot rows, keeps a dated
list of the symbols to follow, converts the source's cumulative daily volume into
per-pull increments (in batch and with Structured Streaming), and computes activity
statistics such as 15-minute heat-map scores, daily totals and pull cadence.

Every operator is a plain function from DataFrame(s) to DataFrame, so operators compose
with ``DataFrame.transform`` and let Catalyst plan the whole job.
"""

__version__ = "0.1.0"
