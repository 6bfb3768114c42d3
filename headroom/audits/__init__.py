"""Data quality audits for late, duplicated, unparseable or inconsistent inputs."""
