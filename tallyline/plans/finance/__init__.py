"""Statements and management reports that reconcile with the daily billing summary."""
