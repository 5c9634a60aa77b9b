"""Structured Streaming jobs: continuous workbook ingest and running account totals."""
