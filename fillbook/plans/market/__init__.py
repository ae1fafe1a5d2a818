"""Jobs that analyse orders, prices and activity across all accounts."""
