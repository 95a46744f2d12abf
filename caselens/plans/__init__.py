"""Whole jobs and named queries."""
