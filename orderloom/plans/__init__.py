"""Query plans: reports, repairs, pricing, standardization, quality checks and loading."""
