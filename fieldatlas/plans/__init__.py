"""End-to-end batch jobs that run operators, write their output and report the results."""
