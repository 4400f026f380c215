"""Structured Streaming jobs: ticks to bars, bar ingest, live forecasts, requests, drift, accuracy."""
