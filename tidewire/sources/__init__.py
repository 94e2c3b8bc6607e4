"""Sources and sinks: the raw topic, saved feed downloads, HTTP publishing."""
