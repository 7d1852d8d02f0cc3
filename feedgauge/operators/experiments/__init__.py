"""A/A and A/B analysis. An arm is one `exp_group` code; the unit of analysis is a user in an arm."""
