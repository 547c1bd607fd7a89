"""DataFrame-to-DataFrame steps: roll-ups, station windows, reports, models and merges."""
