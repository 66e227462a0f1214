"""Tallyline turns overlapping, imperfect feeds of shipment receipts into billing reports."""

__version__ = "0.1.0"
