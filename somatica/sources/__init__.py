"""Readers and writers for the raw shapes the jobs receive and produce."""
