"""Sources and sinks: tables, daily partitions, JSON files, the monitoring API and the event collector."""
