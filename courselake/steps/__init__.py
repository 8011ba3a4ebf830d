"""Standalone jobs that expose the intermediate tables of the loads and models.

Use them to debug a published metric by inspecting the rows at each step. They call the same
functions as the full jobs.
"""
