"""Sources and sinks: the given tables, raw archives, the stage area and the mart."""
