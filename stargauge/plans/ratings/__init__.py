"""Analyses of movie ratings.

Inputs are the stored tables, with no preprocessing. Unless noted otherwise, all finite ratings
are counted, including duplicates, and duplicate movie or user ids never cause join fan-out.
"""
