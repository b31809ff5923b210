"""Multi-step jobs that persist their results. Each job can be safely interrupted and rerun."""
