"""Descriptive analysis of the star schema. ``data_dir`` holds staged tables or a lake."""
