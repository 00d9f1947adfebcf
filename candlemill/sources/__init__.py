"""Data sources and sinks: table definitions, the warehouse directory and the landed feeds."""
