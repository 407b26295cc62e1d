"""Tables maintained incrementally by batch jobs. Updates are idempotent."""
