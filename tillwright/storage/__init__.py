"""Table storage: shared scratch space and atomic publishing."""
