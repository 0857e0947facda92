"""Input sources: tables, text files, message topics, user-defined sources and in-memory collections."""
