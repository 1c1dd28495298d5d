"""Readers of landed tables and streams, and sinks for messages and tables."""
