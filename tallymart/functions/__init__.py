"""Column expressions for dates, text and exact arithmetic. Invalid values return null and never fail a job."""
