"""Typed readers for the raw sources and the ingest of accounting workbooks."""
