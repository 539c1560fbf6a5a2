"""Typed reads of the input tables, sinks, and the feature snapshot store."""
