"""Column expressions shared by many jobs."""
