"""Column expressions for the text, number and time formats of exchanges and spreadsheets."""
