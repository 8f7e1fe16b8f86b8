"""Reading landed tables and parsing landed download payloads."""
