"""Current accounts, campaigns, budgets, strategies, performance, rates and recommendations."""
