"""DataFrame and timeline transformations that build a ledger from fills."""
