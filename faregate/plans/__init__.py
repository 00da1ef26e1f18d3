"""Multi-stage jobs that chain operators and write their outputs."""
