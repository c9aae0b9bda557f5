"""Cluster utilities: shared storage, size-aware broadcasts, skew handling and running totals.

This package contains no mining-specific logic.
"""
