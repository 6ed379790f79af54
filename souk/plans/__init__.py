"""Whole jobs over a folder of exports: star schema, metrics, profiles, publishing."""
