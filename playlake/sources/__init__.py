"""Utilities for reading landed data and for storing and exporting tables."""
