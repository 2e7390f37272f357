"""Input readers, schema validation and table writers."""
