"""Incremental table updates from the CRM's daily extracts, applied between full refreshes."""
