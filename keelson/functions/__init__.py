"""Column-level functions: random draws, array math and schedules."""
