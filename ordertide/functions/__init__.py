"""Column expressions: business rules, money, time and JSON parsing. Nothing here runs a job."""
