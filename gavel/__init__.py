"""gavel: incremental vendor-payment reporting for an auction house, on Spark.

The package joins vendor statements with their sales, clients, lots, VAT
rates and payments, works out exact net totals and bank-transfer sums, finds
the report rows that are new since the previous run, lays them out as
subtotalled per-sale-type and master CSV reports, and keeps versioned
baselines so that a daily run can be retried or replayed safely.

Every step is a DataFrame transform built from Spark SQL functions, so that
Catalyst can push filters into the scans, prune columns and pick join
strategies, and the work partitions across a cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
