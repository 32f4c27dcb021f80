"""Analyses of complaints, businesses and lots that go beyond the five marts."""
