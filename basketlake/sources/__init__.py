"""Sources and sinks: extracts, source contracts, landed CSV lines, stored tables."""
