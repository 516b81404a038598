"""The master build and the jobs that read it."""
