"""The normalised 25-table database: constraints, and conversion to and from the raw tables."""
