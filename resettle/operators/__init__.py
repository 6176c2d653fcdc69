"""General-purpose DataFrame operators for relational migration, independent of the HR domain."""
