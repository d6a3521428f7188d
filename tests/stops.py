"""Stopping a job after each of its recorded steps."""

from gridlake.plans import history


class Stopped(Exception):
    """Stands for a job that was killed."""
