"""DataFrame operators that profile, clean, validate and summarise transactions."""
