"""Detect receipts and accounts with likely billing errors."""
