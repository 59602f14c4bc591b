"""Reusable DataFrame operators: event unnesting, run versions, graph closure, checks."""
