"""Reports and audits over rosters, punches, delegations and attendance."""
