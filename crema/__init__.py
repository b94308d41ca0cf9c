"""crema: Spark-native telemetry warehouse for coffee-machine fleets.

Raw machine feeds (drinks, cleaning cycles, rinses and messages) are landed as
files, cleaned into typed Silver tables, loaded idempotently into a star schema
with reporting views and quality checks, and used to forecast next-week drink
demand and the time until each machine's next cleaning.

Every transform is a DataFrame -> DataFrame function so that the same logic
runs in batch jobs, in Structured Streaming micro-batches and in tests.
"""

__version__ = "0.1.0"
