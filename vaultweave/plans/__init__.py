"""End-to-end jobs and named queries over a warehouse export directory."""
