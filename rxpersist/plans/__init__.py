"""End-to-end persistence analyses and the jobs that run them."""
