"""Models for failure triage: import risk scoring, error routing, error clustering and master record linkage."""
