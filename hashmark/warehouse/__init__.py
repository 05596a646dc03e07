"""The star schema warehouse: keyed tables, the load job and exports."""
