"""Column expressions for parsing, tokenising, binning and formatting individual values."""
