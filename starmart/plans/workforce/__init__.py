"""Workforce analytics: employee pay, mobility and retention across fiscal years."""
