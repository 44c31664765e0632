"""Star schema with three dimensions, two fact tables and constraint checks."""
