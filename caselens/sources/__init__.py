"""Sources and sinks: table scans, page folders, listing JSON, CSV and logs."""
