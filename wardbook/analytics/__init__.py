"""Reports, audits, estimates and models over the star schema."""
