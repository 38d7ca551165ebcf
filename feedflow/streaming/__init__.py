"""Structured Streaming helpers: runners, dedup state, windows and resumable scans."""
