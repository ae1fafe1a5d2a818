"""Jobs that read and write the account owners' spreadsheets and the CSV report."""
