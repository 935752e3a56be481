"""Generic DataFrame operators; the incident warehouse in `blotter.plans` is one configuration."""
