"""Audit, replay and roll back the changes that deliveries made to the order table."""
