"""Readers: stored tables, catalog CSV files, the price feed and the rate topic."""
