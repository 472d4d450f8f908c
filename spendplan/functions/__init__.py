"""Column expressions: parsing the export text and formatting the report."""
