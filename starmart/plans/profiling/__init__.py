"""Data quality reports for reviewing a raw export before it is loaded."""
