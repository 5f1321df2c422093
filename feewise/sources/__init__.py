"""Typed scans, schema upgrades, consolidation and file sinks."""
