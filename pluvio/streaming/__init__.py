"""Structured Streaming jobs that keep silver, gold, landed payloads, the quality
gate and forecasts current as input rows arrive."""
