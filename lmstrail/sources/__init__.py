"""Readers, declared schemas, sinks and atomic batch stores."""
