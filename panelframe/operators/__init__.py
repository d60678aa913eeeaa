"""DataFrame-to-DataFrame operators on panel data."""
