"""Performance, holdings, risk and market reports built on trades and priced fills."""
