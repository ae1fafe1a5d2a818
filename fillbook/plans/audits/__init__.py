"""Jobs that detect data quality issues in the inputs and report their impact on the ledger."""
