"""Skew-tolerant DataFrame operations shared across jobs."""
