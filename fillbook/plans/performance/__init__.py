"""Jobs that report trading performance."""
