"""Structured Streaming inboxes for Nmap, Nessus and web probe results."""
