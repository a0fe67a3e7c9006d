"""Batch jobs for offline analysis of historical data and for table maintenance."""
