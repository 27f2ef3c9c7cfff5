"""Jobs that bind operators to the shop, jobs, accounts, ratings and posts tables."""
