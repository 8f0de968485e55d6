"""Dashboards and reports over the warehouse."""
