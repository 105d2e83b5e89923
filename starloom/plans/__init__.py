"""Load plans: jobs that populate the warehouse, one layer at a time or end to end."""
