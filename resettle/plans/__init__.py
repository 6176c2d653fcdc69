"""Jobs that modify a target: the full migration, individual stages, incremental loads and cleanup.

Each job takes ``(spark, source, target_dir, settings)``. ``source`` is a directory of legacy tables or a
``Source``. ``target_dir`` is where the target tables are stored; if omitted, the job is a dry run in
temporary storage. Jobs that use the same ``target_dir`` share state.
"""
