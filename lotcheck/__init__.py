"""Validation, reconciliation and reporting for batch-and-bag traceability data on Spark."""
