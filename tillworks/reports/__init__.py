"""Business reports. Each runs against a source directory or a built warehouse."""
