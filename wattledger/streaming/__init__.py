"""Structured Streaming jobs that incrementally update stored tables.

Deliveries can arrive years late and must still be processed, so a watermark could never evict
their state. These jobs therefore keep state in partitioned tables instead of the executors' state
store: each micro-batch reads and writes only the affected partitions, using idempotent merges that
are safe to replay.

Every job returns its started query. By default it processes all available data and stops; with
`every`, a trigger interval such as "5 minutes", it keeps running. When restarted on the same
namespace, it resumes from its checkpoint.
"""
