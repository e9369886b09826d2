"""Reading extracts with declared schemas, change feeds and derived domains."""
