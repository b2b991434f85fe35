"""Structured Streaming jobs fed by files arriving in a table folder.

Both jobs are stateless per micro-batch: each batch is reduced on its own and its
result is written to a partition named by the batch id, replacing that partition.
Structured Streaming replays an unfinished batch with the same id and the same input
after a restart, so a replay overwrites its own partition: nothing is lost or counted
twice. Readers fold the partitions into the current result. No watermark is used, so
lines arriving late (by any amount) still count.
"""
