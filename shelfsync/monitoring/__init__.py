"""Monitoring reports for the fetcher's requests, tokens, runs and schedules."""
