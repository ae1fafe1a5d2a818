"""Storage layer: temporary scratch tables and persistent versioned tables."""
