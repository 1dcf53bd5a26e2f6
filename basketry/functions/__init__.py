"""Column expressions shared by the jobs: dates, text cleaning and keys."""
