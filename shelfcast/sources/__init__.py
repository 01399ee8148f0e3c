"""Sources and sinks: declared schemas, extract loading and table writes."""
