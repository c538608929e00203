"""Analytical warehouse queries for dashboards and analysts."""
