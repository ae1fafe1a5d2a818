"""Data quality audits: input reconciliation, checks against market data, and the cost of errors."""
