"""Constraint checks, feed validation and reconciliation."""
