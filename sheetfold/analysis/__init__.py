"""Data quality reports for maintainers of the sheets and the dictionary."""
