"""DataFrame-to-DataFrame operators the jobs are built from.

Operators never create a session, collect rows or run actions; they only
extend the logical plan.
"""
