"""Column expressions for times, dates, fixed-width fields and names, without Python UDFs."""
