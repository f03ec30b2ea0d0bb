"""Sources and sinks: the message log, consumer positions and layer tables."""
