"""Writers: time-partitioned tables, upserts, retention, quarantine, topics."""
