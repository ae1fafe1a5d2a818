"""Jobs that fit, save and evaluate models of traders and trades."""
