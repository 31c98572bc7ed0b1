"""DataFrame operators over event logs, cases and stays."""
