"""Sources and sinks: invoice-line scans, the landing feed, CSV and table writers."""
