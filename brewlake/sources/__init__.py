"""Sources and sinks: landed bronze lines, the API response log, and the lake layers."""
