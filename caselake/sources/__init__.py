"""Sources and sinks: the search service, landed pages, backups, input tables and the lake."""
