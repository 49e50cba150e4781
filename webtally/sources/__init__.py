"""Sources and sinks: tables, delimited text, JSON, CSV and topic records."""
