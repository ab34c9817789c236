"""Jobs composed of operators, sources and sinks."""
