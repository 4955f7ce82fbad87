"""Readers for the stored inputs and writers for the reports."""
