"""Structured Streaming ingestion of wallet events and servicing reports."""
