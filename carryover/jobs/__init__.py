"""Restartable jobs that apply the plans to a workspace and record an audit trail."""
