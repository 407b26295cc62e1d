"""Reusable DataFrame transformations, shared by the services and the batch jobs."""
