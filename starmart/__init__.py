"""A payroll warehouse on PySpark: profile a raw export, load it into a star schema and generate reports."""

__version__ = "0.1.0"
