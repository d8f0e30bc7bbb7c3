"""Column expressions shared by readers, annotators and jobs."""
