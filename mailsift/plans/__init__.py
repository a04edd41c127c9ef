"""Batch jobs: each reads its inputs, applies the operators and writes its outputs.

All jobs are idempotent: rerunning an interrupted or successful job neither loses nor duplicates
data.
"""
