"""History, trend, graph and allocation analyses that extend the daily report."""
