"""The mart's business logic as DataFrame transformations. Nothing here writes to a table."""
