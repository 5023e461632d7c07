"""Sources and sinks: stored tables, API responses, landing table, day files
and raw history."""
