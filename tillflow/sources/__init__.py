"""Data sources and sinks: input tables, streaming feeds and warehouse tables."""
