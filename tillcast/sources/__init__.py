"""Read input tables and workbooks, and store results."""
