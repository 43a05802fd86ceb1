"""Batch jobs over a catalog folder: each reads the tables it needs and runs
the operators it is named after. Jobs that store results take their store
and checkpoint folders from the session's shared folder."""
