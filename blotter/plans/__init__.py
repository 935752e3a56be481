"""The incident warehouse: dimension and fact builds, loads, checks and analyses."""
