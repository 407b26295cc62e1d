"""Streaming services: queries that run until stopped and resume without data loss or duplicates."""
