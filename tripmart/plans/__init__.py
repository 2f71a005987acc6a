"""The trip pipeline, its jobs, marts, checks, loads and analytics."""
