"""Text readers and writers, stored round snapshots and catalog tables."""
