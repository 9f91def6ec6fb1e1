"""Structured Streaming jobs that incrementally update stored tables from scraped data.

No job uses a watermark, so late rows and late duplicates are handled exactly as in a batch run.
"""
