"""Readers: tables bound to their declared schemas, and the ad-click topic."""
