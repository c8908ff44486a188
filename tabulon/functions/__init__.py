"""Column expressions for file names, URLs and run names."""
