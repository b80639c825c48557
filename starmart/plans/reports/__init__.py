"""Reports on payroll spending by agency, location and job."""
