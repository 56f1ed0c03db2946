"""Column expressions shared by the builds and reports."""
