"""Data sources and sinks: input tables, CSV deliveries, stored tables and exports."""
