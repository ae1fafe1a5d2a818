"""Jobs that report account holdings and risk exposure."""
