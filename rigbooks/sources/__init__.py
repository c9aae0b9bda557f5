"""Readers and writers for input tables, feed payloads, uploads, exports and stored tables."""
