"""Billing audits: override impact, billing history, and samples for review."""
