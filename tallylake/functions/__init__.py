"""Column expressions for strings, dates, JSON values, column names and declared types."""
