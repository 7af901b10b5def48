"""Native column expressions shared by the jobs."""
