"""Models, reports and data quality checks, each defined as a lazy DataFrame transformation."""
