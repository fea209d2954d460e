"""Column expressions for headers, addresses, dates, subjects and report text."""
