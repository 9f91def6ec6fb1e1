"""Readers for scraped CSV deliveries and Parquet tables, and the table store for results."""
