"""Sources and sinks: stored tables, day-partitioned layouts, JSON export,
topic folders and versioned current-state tables."""
