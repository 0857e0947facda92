"""Output sinks: tables, topics, key-value hashes, search indexes and SQL databases.

Each external store has a file-backed substitute with the same interface.
"""
