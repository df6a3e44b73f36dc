"""Rule building blocks: typed views, per-key aggregates and rule tests."""
