"""Structured Streaming versions of the operators.

Sources are the price topic (Kafka, or a folder of files with the Kafka
columns), landed trade files and landed vendor bar files.  Every query is
checkpointed, so a stopped query resumes where it left off, and its sink is
idempotent per micro-batch, so a replayed batch changes nothing.
"""
