"""Daily KPIs, the reports built from them, and audience counts."""
