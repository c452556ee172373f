"""Input readers and the output tables that the jobs write."""
