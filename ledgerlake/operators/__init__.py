"""DataFrame transformations: row rules, thresholds, history, star schema, reports."""
