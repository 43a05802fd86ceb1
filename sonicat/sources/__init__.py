"""Sources and sinks: catalog tables, topics and stored collections."""
