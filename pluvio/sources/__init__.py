"""Readers and writers: the hourly feed, bronze station files, yearly archives,
weather-service payloads, crop uploads and the silver/gold layers."""
