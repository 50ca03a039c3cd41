"""Operational analysis of no-shows, wait times and schedule utilization."""
