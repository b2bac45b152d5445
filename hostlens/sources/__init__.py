"""Readers with explicit schemas: inventory tables, Nmap and Nessus XML,
rule files, saved pages, web results, scanner responses and JDBC."""
