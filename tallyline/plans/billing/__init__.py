"""The core billing pipeline: read, clean, stage, merge, summarise and export."""
