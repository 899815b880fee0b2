"""Sources and sinks: tables, export folders, the content store and remote services."""
