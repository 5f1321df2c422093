"""Composite report plans and the runnable jobs that read tables from a folder."""
