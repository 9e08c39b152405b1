"""Column lists, code lists and small column expressions shared by the jobs."""
