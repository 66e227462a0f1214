"""Table maintenance between runs: compaction, corrections, backfills and rollbacks."""
