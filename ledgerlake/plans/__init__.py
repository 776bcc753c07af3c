"""Run plans: the nightly warehouse run, table snapshots and rollup refresh."""
