"""Streaming jobs that keep tables current as input files arrive.

Each takes a session, a data folder and an output folder, which also holds its checkpoint: run it
again on the same folder to resume where it stopped. Records are booked weeks late, so there are
no watermarks and nothing is ever too late.

``sql/`` states in plain SQL what each job has computed once all input has arrived.
"""
